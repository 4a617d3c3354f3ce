"""Loads that break off at any point, ids of new rows, and marts that follow the loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import cells_frame, entry, feed_frame, listing_frame, six_station_entries, workbook_cells
from fuelwatch.operators.marts import Marts
from fuelwatch.operators.status import coverage_by_period
from fuelwatch.plans.loads import ArchiveInputs, apply_load
from fuelwatch.plans.stored_marts import MARTS, refresh_marts
from fuelwatch.plans.weekly_changes import load_changed_weeks
from fuelwatch.session import new_job_dir
from fuelwatch.sources.warehouse import Warehouse

WEEKS = [dt.date(2026, 7, 13), dt.date(2026, 7, 6)]


def inputs_of(spark, rows, cells=()):
    paths = sorted({r["source_path"] for r in rows} | {c[0] for c in cells})
    return ArchiveInputs(listing_frame(spark, paths), feed_frame(spark, rows), cells_frame(spark, list(cells)))


def rebranded(day, brand="NEW BRAND"):
    rows = six_station_entries(day)
    rows[0]["rotulo"] = brand
    return rows


def contents(wh):
    products = {(r.source, r.external_id): (r.title, r.brand) for r in wh.product_keys().collect()}
    prices = sorted(map(tuple, wh.snapshot_keys().select("source", "external_id", "collected_at", "price_eur").collect()))
    return products, prices


class StoppingWarehouse(Warehouse):
    """Breaks off at one of its writes."""

    stop_at = None
    writes = 0

    def replace_partitions(self, name, df):
        self.writes += 1
        if self.writes == self.stop_at:
            raise InterruptedError(name)
        super().replace_partitions(name, df)


def test_new_ids_follow_the_highest_and_stay(spark):
    wh = Warehouse(spark, new_job_dir(spark, "ids"))
    first = inputs_of(spark, six_station_entries("2026-07-19") + six_station_entries("2026-07-20"))
    ids = lambda name: {r.id for r in wh.read(name).select("id").collect()}
    apply_load(spark, wh, first)
    assert ids("products") == set(range(1, 14)) and ids("price_snapshots") == set(range(1, 27))
    before = wh.read("products").select("id", "external_id").collect()
    more = [entry("2026-07-21", 9, f"9{i}", "A", "P", "T", "1,5", "", "") for i in range(3)]
    apply_load(spark, wh, inputs_of(spark, six_station_entries("2026-07-19") + more))
    apply_load(spark, wh, first)
    assert ids("products") == set(range(1, 17)) and ids("price_snapshots") == set(range(1, 30))
    assert set(before) < set(wh.read("products").select("id", "external_id").collect())


def test_stored_marts_follow_every_load(spark):
    wh = Warehouse(spark, new_job_dir(spark, "marts"))

    def check(rewritten):
        assert refresh_marts(spark, wh)["mart_regional_spread"] == rewritten
        whole = Marts(*wh.stored_view()[:3])
        for mart, compute in MARTS.items():
            expected = compute(whole)
            if mart == "coverage_days":
                continue
            assert sorted(map(str, wh.read(mart).select(expected.columns).collect())) == sorted(map(str, expected.collect()))

    book = workbook_cells("2026-07-20", WEEKS, {}, {"Prices with taxes": {"ES_price_with_tax_euro95": [1542.0, 1540.0]},
                                                    "Prices wo taxes": {"ES_price_wo_tax_euro95": [951.0, 950.0]}})
    two_days = six_station_entries("2026-07-18") + six_station_entries("2026-07-19")
    apply_load(spark, wh, inputs_of(spark, two_days, book))
    check(2)
    check(0)
    apply_load(spark, wh, inputs_of(spark, six_station_entries("2026-07-20")))
    check(1)
    # Another brand moves the station's earlier prices too, and a group without stations goes.
    apply_load(spark, wh, inputs_of(spark, rebranded("2026-07-21")))
    check(4)
    assert wh.read("mart_regional_spread").where("name = 'CARREFOUR'").count() == 0
    apply_load(spark, wh, inputs_of(spark, rebranded("2026-07-21")))
    check(0)
    more = six_station_entries("2026-08-01")[:2]
    more[0]["ideess"] = "1"
    apply_load(spark, wh, inputs_of(spark, more))
    check(1)
    coverage = {(r.period, str(r.period_start)): (r.stations_est, r.points, r.days) for r in coverage_by_period(wh.read("coverage_days")).collect()}
    assert coverage == {("month", "2026-07-01"): (6.0, 52, 4), ("month", "2026-08-01"): (2.0, 5, 1),
                        ("year", "2026-01-01"): (7.0, 57, 5), ("all", "2026-07-18"): (7.0, 57, 5)}


def test_only_changed_weeks_are_written(spark):
    def book(day, euro95, without):
        return workbook_cells(day, WEEKS, {}, {"Prices with taxes": {"ES_price_with_tax_euro95": euro95},
                                               "Prices wo taxes": {"ES_price_wo_tax_euro95": without}})

    wh = Warehouse(spark, new_job_dir(spark, "weeks"))
    books = (book("2026-07-13", [1542.0, 1540.0], [951.0, 950.0]) + book("2026-07-20", [1542.0, 1541.0], [951.0, 950.0])
             + book("2026-07-27", [1542.0, 1541.0], [None, 950.0]))
    changes = lambda: sorted((str(r.drop_date), str(r.week), r.n_added, r.n_changed)
                             for r in load_changed_weeks(spark, wh, inputs_of(spark, [], books)).collect())
    assert changes() == [("2026-07-13", "2026-07-06", 1, 0), ("2026-07-13", "2026-07-13", 1, 0),
                         ("2026-07-20", "2026-07-06", 0, 1), ("2026-07-27", "2026-07-13", 0, 1)]
    whole = Warehouse(spark, new_job_dir(spark, "whole"))
    apply_load(spark, whole, inputs_of(spark, [], books))
    prices = lambda of: sorted(map(str, of.snapshot_keys().collect()))
    assert prices(wh) == prices(whole)
    files = lambda: {r[0] for r in wh.read("price_snapshots").select(F.input_file_name()).distinct().collect()}
    before = files()
    assert changes() == [] and files() == before
    assert wh.read("runs").count() == 6
