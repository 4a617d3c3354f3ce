"""Physical-plan properties: native evaluation, pushed filters, pruned columns."""

import pytest

from fuelwatch import jobs

NATIVE = ["normalize_prices", "feed_quarantine", "station_fuel_unpivot", "station_attrs",
          "bulletin_unpivot", "tax_kind_merge", "national_daily_avg", "mart_regional_spread",
          "mart_spain_vs_eu", "latest_pump_prices", "province_extremes", "tax_share_ranking",
          "country_comparison", "province_price_quantiles", "coverage_stats",
          "approx_coverage_stats", "constraint_checks", "station_rebrands", "brand_price_gap"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE)
def test_query_runs_without_python_workers(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_link_extraction_uses_arrow_batches(spark, data_dir):
    plan = _plan(jobs.history_link_extract(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" in plan


def test_latest_day_filter_reaches_the_snapshot_scan(spark, data_dir):
    df = jobs.latest_pump_prices(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "EqualTo(collected_at,ScalarSubquery" in plan.replace(" ", "")


def test_mart_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.national_daily_avg(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<product_id:bigint,collected_at:date,price_eur:decimal(10,3)>" in plan
    assert "is_available" not in plan
