"""Whole rows are only shuffled where they must be, on small made-up feeds."""

import datetime as dt

import pytest

from fixtures import cells_frame, entry, feed_frame, listing_frame, feed_path, six_station_entries
from fuelwatch import jobs
from fuelwatch.operators import markets as MK, marts
from fuelwatch.operators import merge as MG
from fuelwatch.operators import quality as Q
from fuelwatch.operators import stations as S
from fuelwatch.plans.loads import ArchiveInputs, apply_load
from fuelwatch.plans.staging import StagedLoad
from fuelwatch.plans.stored_marts import refresh_marts
from fuelwatch.sources import archive
from fuelwatch.sources.warehouse import Warehouse
from pyspark.sql import functions as F

DAY = "2026-07-19"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def feed(spark):
    """Six stations, the first of them twice."""
    entries = six_station_entries(DAY)
    return feed_frame(spark, [*entries, entries[0]])


def test_only_repeated_entries_are_compared(feed):
    single, others = S.split_repeats(feed, S.ENTRY_KEY)
    assert sorted(r.list_pos for r in single.collect()) == [1, 2, 3, 4, 5]
    assert [r.list_pos for r in others.collect()] == [0, 0]


def test_numbers_that_lie_together_are_compared_as_words(spark):
    numbers = lambda *rows: spark.createDataFrame(rows, "id long, day int")
    assert Q.numbers_are_unique(numbers((-64, 1), (-1, 1), (0, 1), (63, 1), (64, 1)), "id")
    assert Q.numbers_are_unique(numbers((5, 1), (5, 2), (6, None)), "id", "day")
    assert not Q.numbers_are_unique(numbers((5, 1), (5, 2)), "id")
    assert not Q.numbers_are_unique(numbers((5, None), (5, None)), "id", "day")
    assert not Q.numbers_are_unique(numbers((5, 1), (None, 1)), "id")


def test_feed_scan_passes_single_entries_on(spark, feed):
    scan = archive.station_feed_scan(feed, listing_frame(spark, [feed_path(DAY)]))
    assert "LeftAnti" in plan_of(scan) and scan.count() == 6


def test_attributes_pass_single_entries_on(feed):
    attrs = S.station_attrs(feed)
    assert "LeftAnti" in plan_of(attrs) and attrs.count() == 6


def test_quarantine_shuffles_unusable_entries_only(feed):
    found = S.feed_quarantine(feed)
    assert "Filter" in plan_of(found).split("Exchange", 1)[1] and found.isEmpty()


def test_newest_labels_need_no_sort_of_all_prices(spark):
    entries = six_station_entries(DAY) + [{**e, "rotulo": "NEW"} for e in six_station_entries("2026-07-20")]
    found = S.newest_labels(S.station_prices_wide(feed_frame(spark, entries)))
    assert "SortAggregate" not in plan_of(found)
    newest = found.groupBy("external_id").agg(F.max_by("attrs.brand", "drop_date").alias("brand")).collect()
    assert len(newest) == 13 and {r.brand for r in newest} == {"NEW"}


def test_new_rows_get_ids_without_a_shuffle(spark, tmp_path):
    staged = StagedLoad(spark, Warehouse(spark, str(tmp_path)), "load")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = staged.stage("products", None, spark.range(0, 40, 1, 4).withColumn("n", F.col("id")), F.lit(5))
        assert "SortMergeJoin" not in plan_of(rows)
        assert sorted(r.id for r in rows.collect()) == list(range(6, 46))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_calendars_span_several_numbers(spark):
    first = dt.date(2025, 1, 1)
    day = lambda n: first + dt.timedelta(n)
    prices = spark.createDataFrame([("1", "g95", day(n)) for n in (0, 63, 64, 130)], "ideess string, category string, drop_date date")
    cuts = spark.createDataFrame([("1", "g95", day(64))], "ideess string, category string, price_date date")
    [row] = MK.price_calendars(prices, cuts, 3).collect()
    assert (row.priced, row.cut, row.answered) == ([1 - 2**63, 1, 4], [0, 1, 0], [-2**63, 0, 0])


def test_forecast_reads_prices_that_were_parsed_once(spark, data_dir):
    assert "station_feed" not in plan_of(jobs.station_price_forecast(spark, f"{data_dir}/sf0.001"))


def test_few_single_rows_share_a_cell_with_a_repeated_key(spark):
    rows = spark.range(200_000).union(spark.range(20_000)).toDF("n")
    single, others = S.split_repeats(rows, ["n"])
    assert 40_000 <= others.count() < 40_500 and single.count() > 179_500


def test_dates_of_prices_are_sent_as_distances(spark, tmp_path):
    wh, day = Warehouse(spark, str(tmp_path)), dt.date(2026, 7, 19)
    rows = [(1, 1, day, day, day), (2, 1, day, None, dt.date(2026, 1, 1)), (3, 1, None, day, None)]
    prices = spark.createDataFrame(rows, "id long, product_id long, collected_at date, drop_date date, period date").selectExpr(
        "*", "1.5 price_eur", "null price_pre_tax_eur", "true is_available", "1 source_id")
    assert "datediff" in plan_of(wh._conform("price_snapshots", prices)).split("Exchange", 1)[1]
    wh.replace_partitions("price_snapshots", prices)
    found = wh.read("price_snapshots").select("id", "product_id", "collected_at", "drop_date", "period").orderBy("id")
    assert [tuple(r) for r in found.collect()] == rows


def test_stored_marts_join_station_prices_with_products_once(spark, tmp_path, monkeypatch):
    joined, facts = [], marts.price_facts
    monkeypatch.setattr(marts, "price_facts", lambda *given: joined.append(given[-1]) or facts(*given))
    refresh_marts(spark, Warehouse(spark, str(tmp_path)))
    assert joined.count("fuel_es") == 1


def test_drift_compares_prices_of_stored_days_only(spark):
    prices = spark.createDataFrame([("fuel_es", "1:g95", dt.date(2026, 7, d), 1.5, None) for d in (1, 2)],
                                   "source string, external_id string, collected_at date, price_eur double, price_pre_tax_eur double")
    found = Q.warehouse_drift(prices.where("day(collected_at) = 1"), prices)
    assert "LeftSemi" in plan_of(found)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(0, 0, 0, 1), (1, 0, 0, 0)]


@pytest.fixture
def two_stations(spark):
    """Prices of two stations, and three products: the second station's diesel isn't known."""
    prices = spark.createDataFrame([(1, "7", dt.date(2026, 7, 19), 1.5, None, 1.4), (1, "7", dt.date(2026, 7, 20), None, None, 1.3),
                                    (1, "a:b", dt.date(2026, 7, 20), 1.6, None, None)],
                                   "source_id long, ideess string, drop_date date, price_g95 double, price_g98 double, price_diesel double")
    products = spark.createDataFrame([(1, 10, "7:g95"), (1, 11, "7:diesel"), (1, 12, "a:b:g95"), (2, 13, "7:g95")],
                                     "source_id long, id long, external_id string")
    return prices, products


def test_prices_meet_their_products_a_station_at_a_time(two_stations):
    found = MG.station_snapshots(*two_stations)
    # Fuels become rows of their own only after the last shuffle.
    assert "Generate" not in plan_of(found).split("Exchange", 1)[1]
    assert sorted((r.product_id, r.collected_at.day, r.price_eur) for r in found.collect()) == [
        (10, 19, 1.5), (11, 19, 1.4), (11, 20, 1.3), (12, 20, 1.6)]


def test_a_price_without_a_product_fails(two_stations):
    prices, products = two_stations
    with pytest.raises(Exception, match="unknown product key: 7:diesel"):
        MG.station_snapshots(prices, products.where("id != 11")).collect()


def test_staged_prices_are_swapped_in_without_a_shuffle(spark, tmp_path, monkeypatch):
    written, conform = {}, Warehouse._conform

    def noted(wh, name, df):
        written[name] = plan_of(out := conform(wh, name, df))
        return out

    monkeypatch.setattr(Warehouse, "_conform", noted)
    before, wh = spark.conf.get("spark.sql.files.maxPartitionBytes"), Warehouse(spark, str(tmp_path))
    apply_load(spark, wh, ArchiveInputs(listing_frame(spark, [feed_path(DAY)]), feed_frame(spark, six_station_entries(DAY)),
                                        cells_frame(spark, [])))
    assert "REBALANCE" not in written["price_snapshots"] and "REBALANCE" in written["products"]
    assert wh.read("price_snapshots").count() == 13 and spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_loads_look_for_repeated_stations_once(spark, tmp_path, monkeypatch):
    looked, cells = [], S.repeated_cells
    monkeypatch.setattr(S, "repeated_cells", lambda rows, keys: looked.append(keys) or cells(rows, keys))
    entries = six_station_entries(DAY)
    wh = Warehouse(spark, str(tmp_path))
    found = apply_load(spark, wh, ArchiveInputs(listing_frame(spark, [feed_path(DAY)]), feed_frame(spark, [*entries, entries[0]]),
                                                cells_frame(spark, [])))
    assert looked == [S.STATION_KEY] and [r.items_ok for r in found.runs.collect()] == [13]
