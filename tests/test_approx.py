import math
import random
from decimal import Decimal

from fuelwatch.operators import reports as R
from fuelwatch.operators import status as ST
from fuelwatch.schemas import PRODUCTS, SNAPSHOTS, SOURCES


def _facts(spark, groups):
    rows = []
    for (province, day), prices in groups.items():
        for i, p in enumerate(prices):
            rows.append((i, f"{i}:g95", "g95", day, Decimal(p), None, "B", province, None))
    return spark.createDataFrame(
        rows, "product_id long, external_id string, category string, collected_at date, "
              "price_eur decimal(10,3), price_pre_tax_eur decimal(10,3), brand string, "
              "province string, country string")


def _exact(prices, q):
    ordered = sorted(prices)
    return ordered[math.ceil(q * len(ordered)) - 1]


def test_quantiles_are_prices_at_the_nearest_rank(spark):
    import datetime as dt
    rng = random.Random(7)
    day = dt.date(2025, 6, 1)
    groups = {
        ("A", day): [f"1.{n:03d}" for n in range(1, 11)],
        ("B", day): [f"1.{rng.randint(300, 700):03d}" for _ in range(501)],
        (None, day): ["1.500"],
    }
    got = {r.name: r for r in R.province_price_quantiles(_facts(spark, groups)).collect()}
    for (name, _), prices in groups.items():
        decimals = [Decimal(p) for p in prices]
        row = got[name]
        assert row.n_stations == len(prices)
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value == _exact(decimals, q), (name, q)


def test_distinct_estimates_exact_when_small_and_close_when_large(spark):
    import datetime as dt
    sources = spark.createDataFrame([(1, "fuel_es", "api", "u")], SOURCES)
    for n_stations in (100, 20_000):
        products = spark.createDataFrame(
            [(i, 1, f"{i}:g95", "t", "g95", None, None, dt.datetime(2025, 1, 1))
             for i in range(n_stations)], PRODUCTS)
        snaps = spark.createDataFrame(
            [(i, i % n_stations, dt.date(2025, 1, 1) + dt.timedelta(days=i % 300),
              Decimal("1.5"), None, True) for i in range(30_000)], SNAPSHOTS)
        row = ST.approx_coverage_stats(spark, sources, products, snaps).first()
        exact = ST.coverage_stats(spark, sources, products, snaps).first()
        assert row.points == exact.points == 30_000
        if n_stations <= 100:
            assert row.stations_est == exact.stations
        assert abs(row.stations_est - exact.stations) <= 0.05 * exact.stations
        assert abs(row.days_est - exact.days) <= 0.05 * exact.days
