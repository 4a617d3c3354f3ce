"""Marts, reports and checks over a small stored warehouse, with results worked out by hand.

Stations 1 (brand A) and 2 (brand B) have g95 prices on two days, station 2 also diesel.
The bulletin has three weeks, one of them four years older than the others.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import cells_frame, entry, feed_frame, feed_path, listing_frame, six_station_entries
from fuelwatch import jobs
from fuelwatch.operators import quality as Q
from fuelwatch.schemas import INPUT_TABLES
from fuelwatch.sources.warehouse import Warehouse

SEEN = dt.datetime(2025, 1, 1)
OLD, LAST, THIS = dt.date(2021, 4, 5), dt.date(2025, 4, 7), dt.date(2025, 4, 14)
MONDAY, TUESDAY = dt.date(2025, 4, 14), dt.date(2025, 4, 15)


def price(text):
    return text and Decimal(text)


def station(number, key, brand, province):
    return (number, 1, key, f"{brand} — Town ({key[2:]})", key[2:], None, (brand, province, "Town", "Road 1", None, None, None), SEEN)


def country(number, key, title):
    return (number, 2, key, title, key[3:], None, (None, None, None, None, None, None, key[:2]), SEEN)


TABLES = {
    "feed_sources": [(1, "fuel_es", "api", "https://a.example/"), (2, "eu_bulletin", "html", "https://b.example/"),
                     (3, "fuel_es_v1", "api", "https://c.example/")],
    "product_catalog": [
        station(1, "1:g95", "A", "P"), station(2, "2:g95", "B", "P"), station(3, "2:diesel", "B", "P"),
        country(4, "ES:g95", "ES — Euro-super 95"), country(5, "FR:g95", "FR — Euro-super 95"),
        country(6, "SE:g95", "SE — Euro-super 95"), country(7, "ES:diesel", "ES — wrong"),
        (8, 3, "1:g95", "old", "g95", None, ("A", None, None, None, None, None, None), SEEN)],
    "price_history": [
        (number, product, day, price(cost), price(untaxed), True) for number, (product, day, cost, untaxed) in enumerate([
            (1, MONDAY, "1.500", None), (2, MONDAY, "1.601", None), (1, TUESDAY, "1.510", None), (2, TUESDAY, "1.600", None),
            (3, TUESDAY, "1.400", None), (4, OLD, "1.200", "0.700"), (4, LAST, "1.530", "0.900"), (4, THIS, "1.540", "0.910"),
            (5, LAST, "1.700", None), (6, THIS, "1.800", "0.900"), (7, LAST, "1.450", "0.870"), (8, OLD, "1.100", None)], 1)],
    "load_runs": [(number, 3 if number == 4 else 9 if number == 11 else 1, SEEN + dt.timedelta(hours=number), SEEN, number, 0, "ok",
                   dt.date(2025, 4, number)) for number in range(1, 12)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, INPUT_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame):
    """All rows as tuples, in order, with decimals as text."""
    plain = [tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in frame.collect()]
    return sorted(plain, key=lambda row: [(v is None, str(v)) for v in row])


def test_price_history_has_station_means_and_bulletin_prices(spark, root):
    found = jobs.mart_price_history(spark, root).select("series", "country", "category", "price_date", "price_eur", "price_pre_tax_eur", "n_products")
    assert rows(found) == [
        ("es_stations", "ES", "diesel", TUESDAY, "1.400", None, 1),
        ("es_stations", "ES", "g95", MONDAY, "1.551", None, 2),  # 1.5505 rounds up
        ("es_stations", "ES", "g95", TUESDAY, "1.555", None, 2),
        ("eu_bulletin", "ES", "diesel", LAST, "1.450", "0.870", 1),
        ("eu_bulletin", "ES", "g95", OLD, "1.200", "0.700", 1),
        ("eu_bulletin", "ES", "g95", LAST, "1.530", "0.900", 1),
        ("eu_bulletin", "ES", "g95", THIS, "1.540", "0.910", 1),
        ("eu_bulletin", "FR", "g95", LAST, "1.700", None, 1),
        ("eu_bulletin", "SE", "g95", THIS, "1.800", "0.900", 1)]


def test_comparison_mart_keeps_its_countries_and_adds_the_tax_share(spark, root):
    found = jobs.mart_spain_vs_eu(spark, root).select("week", "country", "category", "price_eur", "price_pre_tax_eur", "tax_share")
    assert rows(found) == [
        (OLD, "ES", "g95", "1.200", "0.700", "0.417"), (LAST, "ES", "diesel", "1.450", "0.870", "0.400"),
        (LAST, "ES", "g95", "1.530", "0.900", "0.412"), (LAST, "FR", "g95", "1.700", None, None),
        (THIS, "ES", "g95", "1.540", "0.910", "0.409")]


def test_reports(spark, root):
    assert rows(jobs.latest_pump_prices(spark, root).select("category", "price_eur", "price_date")) == [
        ("diesel", "1.400", TUESDAY), ("g95", "1.555", TUESDAY)]
    assert rows(jobs.country_price_history(spark, root).select("price_date", "g95", "diesel")) == [
        (OLD, "1.200", None), (LAST, "1.530", "1.450"), (THIS, "1.540", None)]
    # Three years back from the latest week leave the oldest one out.
    assert rows(jobs.country_comparison(spark, root).select("week", "es", "fr", "de", "eu")) == [
        (LAST, "1.530", "1.700", None, None), (THIS, "1.540", None, None, None)]
    assert rows(jobs.series_last_value(spark, root).select("country", "category", "last_date", "last_value")) == [
        ("ES", "diesel", LAST, "1.450"), ("ES", "g95", THIS, "1.540"), ("FR", "g95", LAST, "1.700")]
    gaps = jobs.brand_price_gap(spark, root).where(F.col("price_date") == TUESDAY).select("name", "category", "gap", "n_stations", "share")
    assert rows(gaps) == [("A", "g95", "-0.045", 1, 0.5), ("B", "diesel", "0.000", 1, 1.0), ("B", "g95", "0.045", 1, 0.5)]


def test_recent_runs_are_the_last_eight_with_a_source(spark, root):
    found = jobs.recent_runs(spark, root).orderBy("id").collect()
    assert [(r.id, r.name) for r in found] == [(n, "fuel_es_v1" if n == 4 else "fuel_es") for n in range(3, 11)]


def test_product_keys_and_attributes(spark, root):
    keys = jobs.product_keys(spark, root).select("id", "source", "owner", "fuel", "expected_title", "title_ok")
    assert rows(keys) == [
        (1, "fuel_es", "1", "g95", "A — Town (g95)", True), (2, "fuel_es", "2", "g95", "B — Town (g95)", True),
        (3, "fuel_es", "2", "diesel", "B — Town (diesel)", True), (4, "eu_bulletin", "ES", "g95", "ES — Euro-super 95", True),
        (5, "eu_bulletin", "FR", "g95", "FR — Euro-super 95", True), (6, "eu_bulletin", "SE", "g95", "SE — Euro-super 95", True),
        (7, "eu_bulletin", "ES", "diesel", "ES — Automotive diesel", False), (8, "fuel_es_v1", "1", "g95", None, False)]
    attributes = {r.id: (r.external_id, r.country, r.province, r.brand) for r in jobs.attr_extract(spark, root).collect()}
    assert len(attributes) == 8
    assert attributes[1] == ("1:g95", None, "P", "A") and attributes[4] == ("ES:g95", "ES", None, None)


def test_coverage_counts_stations_once_and_every_price(spark, root):
    assert rows(jobs.coverage_stats(spark, root).select("stations", "points", "days")) == [(2, 12, 2)]
    summary = jobs.status_page_summary(spark, root).first()
    assert (summary.stations, summary.points, summary.days, summary.latest_date) == (2, 12, 2, TUESDAY)


def test_missing_sources_follow_the_highest_id(spark, root, tmp_path):
    assert rows(jobs.ensure_sources(spark, root).select("id", "name")) == [(1, "fuel_es"), (2, "eu_bulletin"), (3, "fuel_es_v1")]
    spark.createDataFrame([(7, "eu_bulletin", "kept", "kept")], INPUT_TABLES["feed_sources"]).write.parquet(f"{tmp_path}/feed_sources.parquet")
    found = jobs.ensure_sources(spark, str(tmp_path)).select("id", "name", "kind")
    assert rows(found) == [(7, "eu_bulletin", "kept"), (8, "fuel_es", "api")]


def test_every_broken_rule_is_counted(spark, root, tmp_path):
    def violations(folder):
        return {(r.table_name, r.rule): r.violations for r in jobs.constraint_checks(spark, folder).collect() if r.violations}

    assert violations(root) == {("runs", "fk_source"): 1}
    attrs = ("A", "P", "T", "R", None, None, None)
    broken = {
        "feed_sources": [(1, "n", "api", "u"), (1, "n", "x" * 11, "u"), (2, "y" * 101, "api", "z" * 501)],
        "product_catalog": [(1, 1, "k", "t", "g95", None, attrs, SEEN), (2, 1, "k", "t", "c" * 51, "u" * 501, attrs, SEEN),
                            (3, 9, "e" * 101, None, "g95", None, attrs, SEEN)],
        "price_history": [(1, 1, MONDAY, price("1"), None, True), (2, 1, MONDAY, price("1"), None, True), (2, 8, MONDAY, None, None, True)],
        "load_runs": [(1, 1, SEEN, None, 0, 0, "s" * 21, MONDAY), (2, 5, SEEN, None, None, 0, "ok", MONDAY)],
    }
    for name, content in broken.items():
        spark.createDataFrame(content, INPUT_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert violations(str(tmp_path)) == {
        ("sources", "pk_id"): 2, ("sources", "unique_name"): 2, ("sources", "len_kind"): 1, ("sources", "len_name"): 1,
        ("sources", "len_base_url"): 1, ("products", "unique_source_external_id"): 2, ("products", "fk_source"): 1,
        ("products", "not_null"): 1, ("products", "len_external_id"): 1, ("products", "len_category"): 1, ("products", "len_url"): 1,
        ("price_snapshots", "pk_id"): 2, ("price_snapshots", "unique_product_date"): 2, ("price_snapshots", "fk_product"): 1,
        ("price_snapshots", "not_null"): 1, ("runs", "fk_source"): 1, ("runs", "len_status"): 1, ("runs", "not_null"): 1}


def test_drift_tells_equal_changed_and_missing_prices(spark):
    columns = "source string, external_id string, collected_at date, price_eur decimal(10,3), price_pre_tax_eur decimal(10,3)"
    stored = [("s", "a", MONDAY, price("1"), None), ("s", "a", MONDAY, price("2"), None), ("s", "b", MONDAY, price("1"), price("1")),
              ("s", "c", MONDAY, price("1"), None), ("s", "c", OLD, price("1"), None)]
    archive = [("s", "a", MONDAY, price("1"), None), ("s", "b", MONDAY, price("1"), None), ("s", "d", MONDAY, price("1"), None)]
    found = Q.warehouse_drift(spark.createDataFrame(stored, columns), spark.createDataFrame(archive, columns))
    assert rows(found) == [("s", OLD, 0, 0, 1, 0), ("s", MONDAY, 1, 2, 1, 1)]


def test_incoming_prices_find_their_product_by_exact_key(spark, root, tmp_path):
    feed = [entry("2025-06-02", 0, "1", "A", "P", "Town", "1,5", "1,6", "", "", ""), entry("2025-06-03", 0, "2", "B", "P", "Town", "1,5", "", "", "", "")]
    feed_frame(spark, feed).write.parquet(f"{tmp_path}/station_feed.parquet")
    for name in ("feed_sources", "product_catalog"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.resolve_product_ids(spark, str(tmp_path))
    assert rows(found.select("external_id", "price_eur", "product_id")) == [("1:g95", "1.500", 1), ("1:g98", "1.600", None)]


def test_daily_refresh_of_a_lasting_warehouse_reads_only_new_drops(spark, tmp_path):
    def archive(*days):
        root = f"{tmp_path}/{len(days)}"
        entries = [e for day in days for e in six_station_entries(day)]
        feed_frame(spark, entries).write.parquet(f"{root}/station_feed.parquet")
        listing_frame(spark, [feed_path(day) for day in days]).write.parquet(f"{root}/raw_files.parquet")
        cells_frame(spark, []).write.parquet(f"{root}/bulletin_cells.parquet")
        return root

    warehouse = f"{tmp_path}/warehouse"
    summary = lambda root: tuple(jobs.daily_refresh(spark, root, warehouse).first())
    today = dt.date(2026, 7, 20)
    assert summary(archive("2026-07-19")) == (6, 13, 1, dt.date(2026, 7, 19), True, "OPERATIONAL")
    both = archive("2026-07-19", "2026-07-20")
    for _ in range(2):  # nothing is new the second time
        assert summary(both) == (6, 26, 2, today, True, "OPERATIONAL")
    assert [str(r.drop_date) for r in Warehouse(spark, warehouse).read("runs").orderBy("id").collect()] == ["2026-07-19", "2026-07-20"]
    plan = spark.table("mart_spain_vs_eu")._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
