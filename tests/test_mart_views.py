from fuelwatch import jobs


def test_views_equal_the_marts_and_follow_their_tables(spark, data_dir, tmp_path):
    for name in ("feed_sources", "product_catalog", "price_history"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    jobs.mart_views(spark, root)
    counts = {r.view_name: r.n_rows for r in jobs.mart_views(spark, root).collect()}
    for name in ("mart_price_history", "mart_regional_spread", "mart_spain_vs_eu"):
        mart, view = getattr(jobs, name)(spark, root), spark.table(name)
        assert view.columns == mart.columns and view.dtypes == mart.dtypes
        assert view.exceptAll(mart).count() == mart.exceptAll(view).count() == 0
        assert counts[name] == mart.count() > 0
    # Made-up later snapshots: the country prices again, ten years on.
    later = spark.read.parquet(f"{root}/price_history.parquet").where("price_pre_tax_eur is not null")
    added = later.count()
    later.selectExpr("id + 1000000000 as id", "product_id", "cast(collected_at + interval 10 year as date) as collected_at",
                     "price_eur", "price_pre_tax_eur", "is_available").write.mode("append").parquet(
        f"{root}/price_history.parquet")
    assert spark.table("mart_price_history").count() == counts["mart_price_history"] + added > counts["mart_price_history"]
