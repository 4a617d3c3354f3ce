import datetime as dt
from decimal import Decimal

import pytest

from fuelwatch.operators import reports as R
from fuelwatch.operators import status as ST
from fuelwatch.schemas import RUNS, SOURCES

SPAIN_VS_EU = ("week date, country string, category string, price_eur decimal(10,3), "
               "price_pre_tax_eur decimal(10,3), tax_share decimal(15,3)")


def _d(x):
    return None if x is None else Decimal(x)


def test_null_tax_share_ranks_first_and_ties_break_by_country(spark):
    w = dt.date(2026, 7, 13)
    rows = [(w, "ES", "g95", _d("1.542"), _d("0.951"), _d("0.383")),
            (w, "FR", "g95", _d("0"), _d("0.9"), None),
            (w, "DE", "g95", _d("1.6"), None, None),
            (w, "PT", "g95", _d("1.5"), _d("0.925"), _d("0.383")),
            (w, "IT", "diesel", _d("1.7"), _d("0.9"), _d("0.471"))]
    got = R.tax_share_ranking(spark.createDataFrame(rows, SPAIN_VS_EU)).collect()
    assert [(r.rank, r.country) for r in got] == [(1, "DE"), (2, "FR"), (3, "ES"), (4, "PT")]


def test_latest_week_without_the_fuel_gives_no_ranking(spark):
    rows = [(dt.date(2026, 7, 6), "ES", "g95", _d("1.5"), _d("0.9"), _d("0.4")),
            (dt.date(2026, 7, 13), "ES", "diesel", _d("1.4"), _d("0.8"), _d("0.429"))]
    assert R.tax_share_ranking(spark.createDataFrame(rows, SPAIN_VS_EU)).count() == 0


def test_province_extremes_with_three_provinces(spark):
    day = dt.date(2026, 7, 19)
    rows = [("province", name, "g95", day, _d(p), _d(p), _d(p), 1)
            for name, p in [("B", "1.600"), ("A", "1.600"), (None, "1.500")]]
    rows.append(("brand", "X", "g95", day, _d("1.0"), _d("1.0"), _d("1.0"), 1))
    regional = spark.createDataFrame(rows, "dimension string, name string, category string, "
                                     "price_date date, avg_price_eur decimal(10,3), "
                                     "min_price_eur decimal(10,3), max_price_eur decimal(10,3), "
                                     "n_stations bigint")
    got = sorted((r.side, r.rank, r.name) for r in R.province_extremes(regional).collect())
    assert got == [("cheapest", 1, None), ("cheapest", 2, "A"), ("cheapest", 3, "B"),
                   ("dearest", 1, None), ("dearest", 2, "A"), ("dearest", 3, "B")]


def test_trailing_window_bound_on_leap_day(spark):
    weeks = [dt.date(2021, 2, 27), dt.date(2021, 2, 28), dt.date(2024, 2, 29)]
    rows = [(w, "ES", "g95", _d("1.5"), None, None) for w in weeks]
    got = [r.week for r in R.trailing_window(spark.createDataFrame(rows, SPAIN_VS_EU), "week")
           .orderBy("week").collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2024, 2, 29)]


def test_health_is_stale_without_runs_or_at_exactly_three_days(spark):
    now = dt.datetime(2025, 4, 25, tzinfo=dt.timezone.utc)
    sources = spark.createDataFrame([(2, "fuel_es", "api", "u"), (3, "eu_bulletin", "html", "u")],
                                    SOURCES)

    def health(run_rows):
        runs = spark.createDataFrame(run_rows, RUNS)
        row = ST.load_health(ST.latest_run_per_source(ST.recent_runs(runs, sources)), now).first()
        return row.healthy, row.status

    assert health([]) == (False, "STALE")
    fresh = dt.datetime(2025, 4, 22, 0, 0, 1)
    exact = dt.datetime(2025, 4, 22, 0, 0, 0)
    assert health([(1, 2, fresh, fresh, 5, 0, "ok", dt.date(2025, 4, 22))]) == (True, "OPERATIONAL")
    assert health([(1, 2, exact, exact, 5, 0, "ok", dt.date(2025, 4, 22))]) == (False, "STALE")
    # The latest run by id decides, even when its clock is behind an older run.
    assert health([(1, 2, fresh, fresh, 5, 0, "ok", dt.date(2025, 4, 22)),
                   (2, 2, fresh, None, 0, 0, "running", dt.date(2025, 4, 23))]) == (False, "STALE")


def test_series_pivot_rejects_two_values_for_one_cell(spark):
    long = spark.createDataFrame([(dt.date(2025, 1, 1), "g95", _d("1.5")),
                                  (dt.date(2025, 1, 1), "g95", _d("1.6"))],
                                 "price_date date, category string, price_eur decimal(10,3)")
    with pytest.raises(Exception, match="several values"):
        R.series_pivot(long, "price_date", "category", "price_eur", ["g95"]).collect()
