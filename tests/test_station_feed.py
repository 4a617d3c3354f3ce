from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import entry, feed_frame, feed_path, listing_frame, six_station_entries
from fuelwatch.operators import stations as S
from fuelwatch.sources import archive


def test_six_stations_give_thirteen_priced_rows(spark):
    feed = feed_frame(spark, six_station_entries("2026-07-19"))
    rows = S.station_fuel_unpivot(feed).collect()
    keys = {r.external_id for r in rows}
    assert len(rows) == 13
    assert "4375:g98" not in keys
    got = {r.external_id: r for r in rows}["4375:g95"]
    assert got.price_eur == Decimal("1.489")
    assert got.title == "Nº 10.935 — Abengibre (g95)"


def test_attributes_are_verbatim(spark):
    feed = feed_frame(spark, six_station_entries("2026-07-19"))
    attrs = {r.ideess: r.attrs for r in S.station_attrs(feed).collect()}
    assert attrs["4375"].province == "ALBACETE"
    assert attrs["4375"].lat == 39.211417
    assert attrs["13064"].province == "ARABA/ÁLAVA"
    assert attrs["4375"].country is None


def test_latest_position_wins_and_copies_count_once(spark):
    day = "2025-05-01"
    rows = [entry(day, 0, "1", "A", "P", "T", "1,500", "", ""),
            entry(day, 0, "1", "A", "P", "T", "1,500", "", ""),   # exact copy
            entry(day, 5, "1", "A", "P", "T", "1,600", "", "")]   # same station later
    feed = feed_frame(spark, rows)
    priced = S.station_fuel_unpivot(feed).collect()
    assert [(r.external_id, r.price_eur) for r in priced] == [("1:g95", Decimal("1.600"))]
    counts = S.priced_pair_counts(feed).first()
    assert counts.items_ok == 2


def test_invalid_drop_gives_no_rows_and_is_quarantined(spark):
    good = [entry("2025-05-01", 0, "1", "A", "P", "T", "1,5", "", "")]
    bad = [entry("2025-05-02", 0, "1", "A", "P", "T", "1,5", "", ""),
           entry("2025-05-02", 1, "2", "A", "P", "T", "n/a", "", ""),
           entry("2025-05-02", 2, "3", None, "P", "T", "1,5", "", ""),
           entry("2025-05-02", 3, "4", "A", "P", "T", "1,5", "", "", lat="x")]
    feed = feed_frame(spark, good + bad)
    dates = {str(r.drop_date) for r in S.station_fuel_unpivot(feed).collect()}
    assert dates == {"2025-05-01"}
    problems = {(r.ideess, r.field, r.problem, r.raw)
                for r in S.feed_quarantine(feed).collect()}
    assert problems == {("2", "precio_gasolina_95_e5", "garbage_price", "n/a"),
                        ("3", "rotulo", "missing_field", None),
                        ("4", "latitud", "bad_coordinate", "x")}


def test_rebrand_between_consecutive_drops(spark):
    rows = [entry("2025-05-01", 0, "7", "VELARIS", "P", "T", "1,5", "", ""),
            entry("2025-05-03", 0, "7", "VELARIS", "P", "T", "1,5", "", ""),
            entry("2025-05-04", 0, "7", "VELARIS ", "P", "T", "1,5", "", ""),
            entry("2025-05-04", 0, "8", "X", "P", "T", "1,5", "", "")]
    got = S.station_rebrands(feed_frame(spark, rows)).collect()
    assert [(r.ideess, str(r.previous_date), str(r.drop_date), r.previous_brand, r.brand)
            for r in got] == [("7", "2025-05-03", "2025-05-04", "VELARIS", "VELARIS ")]


def test_drop_scan_routes_known_files_and_rejects_bad_directories(spark):
    paths = [feed_path("2025-05-01"), "raw/2025-05-01/eu_bulletin_history.xlsx",
             "raw/2025-05-01/fuel_es.json.gz.tmp", "raw/2025-05-01/x/fuel_es.json.gz",
             "raw/2025-05-02/FUEL_ES.JSON.GZ"]
    got = archive.raw_drop_scan(listing_frame(spark, paths)).collect()
    assert sorted((r.source, r.path) for r in got) == [
        ("eu_bulletin", "raw/2025-05-01/eu_bulletin_history.xlsx"),
        ("fuel_es", "raw/2025-05-01/fuel_es.json.gz")]
    bad = listing_frame(spark, [feed_path("2025-05-01")]).withColumn(
        "path", F.lit("raw/2025-02-30/fuel_es.json.gz"))
    with pytest.raises(Exception, match="not a date"):
        archive.raw_drop_scan(bad).collect()


def test_feed_scan_rejects_document_without_station_list(spark):
    feed = feed_frame(spark, six_station_entries("2026-07-19"))
    listing = listing_frame(spark, [feed_path("2026-07-19")]).withColumn(
        "content_keys", F.array(F.lit("Fecha")))
    with pytest.raises(archive.InvalidArchiveError, match="2026-07-19"):
        archive.station_feed_scan(feed, listing)
    ok = archive.station_feed_scan(feed, listing_frame(spark, [feed_path("2026-07-19")]))
    assert ok.count() == 6
