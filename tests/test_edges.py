"""Edge cases of archive names, headers, links, times and absent tables; the rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import listing_frame
from fuelwatch import jobs
from fuelwatch.operators import bulletin as B
from fuelwatch.operators import status as ST
from fuelwatch.sources import archive


def test_names_end_where_they_end(spark):
    listing = listing_frame(spark, ["raw/2026-07-19/fuel_es.json.gz", "raw/2026-07-19/fuel_es.json.gz\n"])
    assert archive.raw_drop_scan(listing).count() == 1
    assert spark.range(1).where(F.lit("ES_price_with_tax_euro95\n").rlike(B.PRICE_HEADER)).count() == 0


def test_bad_drop_directory_fails_even_a_count(spark):
    listing = listing_frame(spark, ["raw/2026-07-19/fuel_es.json.gz"]).withColumn(
        "path", F.lit("raw/2026-13-45/fuel_es.json.gz"))
    with pytest.raises(Exception, match="not a date"):
        archive.raw_drop_scan(listing).count()


def test_now_is_a_moment_not_a_wall_clock(spark):
    zone = dt.timezone(dt.timedelta(hours=5))
    row = spark.range(1).select(ST._timestamp(dt.datetime(2025, 4, 25, 5, tzinfo=zone)).cast("string").alias("t"))
    assert row.first().t == "2025-04-25 00:00:00"


def test_absent_table_and_clean_feed(spark, data_dir, tmp_path):
    for name in ("feed_sources", "product_catalog", "price_history"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    tables = {r.table_name: (r.present, r.n_rows) for r in jobs.warehouse_tables(spark, str(tmp_path)).collect()}
    assert tables["runs"] == (False, 0) and tables["sources"][0]
    spark.read.parquet(f"{data_dir}/sf0.001/station_feed.parquet").limit(0).write.parquet(
        f"{tmp_path}/station_feed.parquet")
    assert jobs.feed_quarantine(spark, str(tmp_path)).collect() == []
