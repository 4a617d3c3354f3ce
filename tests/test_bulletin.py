import datetime as dt
from decimal import Decimal

from fixtures import cells_frame, workbook_cells
from fuelwatch.operators import bulletin as B

WEEKS = [dt.date(2026, 7, 13), dt.date(2026, 7, 6)]


def _book(spark):
    # Prices per 1000 l; EUR and exchange-rate columns must be ignored.
    values = {
        "Prices with taxes": {
            "ES_price_with_tax_euro95": [1542.5, 1543.5],
            "EU_price_with_tax_euro95": [1851.0, "n.a."],
            "EUR_price_with_tax_euro95": [1700.0, 1700.0],
            "ES_exchange_rate": [1.0, 1.0],
            "PL_price_with_tax_diesel": [None, 1600.0],
        },
        "Prices wo taxes": {
            "ES_price_with_tax_euro95": [951.0, 950.0],  # header says with; the sheet decides
            "NO_price_wo_tax_diesel": [800.0, 0.0],
        },
    }
    return cells_frame(spark, workbook_cells("2026-07-20", WEEKS, {}, values))


def test_price_columns_follow_sheet_not_header(spark):
    cols = {(r.sheet, r.country, r.category, r.price_kind)
            for r in B.bulletin_price_columns(_book(spark)).collect()}
    assert ("Prices wo taxes", "ES", "g95", "wo_tax") in cols
    assert all(c[1] != "EU" or c[2] == "g95" for c in cols)
    assert not any(c[1] in ("EUR", "ES_exchange") for c in cols)


def test_known_prices_and_merge(spark):
    merged = {(r.country, r.category, r.week): r for r in B.tax_kind_merge(_book(spark)).collect()}
    es = merged[("ES", "g95", WEEKS[0])]
    assert (es.with_tax, es.wo_tax) == (Decimal("1.542"), Decimal("0.951"))
    assert merged[("ES", "g95", WEEKS[1])].with_tax == Decimal("1.544")
    assert merged[("EU", "g95", WEEKS[0])].with_tax == Decimal("1.851")
    assert ("EU", "g95", WEEKS[1]) not in merged           # text cell gives no record
    no = merged[("NO", "diesel", WEEKS[1])]
    assert (no.with_tax, no.wo_tax) == (None, Decimal("0.000"))   # zero stays


def test_products_include_pre_tax_only_pairs_and_gate_counts(spark):
    merged = B.tax_kind_merge(_book(spark))
    products = {r.external_id: r.title for r in B.bulletin_products(merged).collect()}
    assert products["NO:diesel"] == "NO — Automotive diesel"
    assert products["ES:g95"] == "ES — Euro-super 95"
    counts = B.gate_counts(B.bulletin_snapshot_gate(merged)).first()
    assert (counts.items_ok, counts.items_failed) == (4, 2)


def test_week_cell_time_is_dropped(spark):
    cells = workbook_cells("2026-07-20", [dt.date(2026, 7, 13)], {},
                           {"Prices with taxes": {"ES_price_with_tax_diesel": [1500.0]}})
    cells = [(p, s, r, c, t, tv, nv, dv.replace(hour=12) if (c == 0 and r >= 3) else dv)
             for (p, s, r, c, t, tv, nv, dv) in cells]
    got = B.observation_date(cells_frame(spark, cells)).collect()
    assert [r.obs_date for r in got] == [dt.date(2026, 7, 13)]


def test_revisions_compare_consecutive_workbooks(spark):
    first = workbook_cells("2026-07-20", WEEKS, {},
                           {"Prices with taxes": {"ES_price_with_tax_euro95": [1542.0, 1540.0]}})
    second = workbook_cells("2026-07-27", WEEKS, {},
                            {"Prices with taxes": {"ES_price_with_tax_euro95": [1542.0, 1541.0]}})
    records = B.bulletin_unpivot(cells_frame(spark, first + second))
    got = [(r.week, r.previous_price, r.price) for r in B.bulletin_revisions(records, records).collect()]
    assert got == [(WEEKS[1], Decimal("1.540"), Decimal("1.541"))]


def test_workbook_without_prices_separates_its_neighbours(spark):
    books = [workbook_cells(day, WEEKS, {}, sheets) for day, sheets in [
        ("2026-07-20", {"Prices with taxes": {"ES_price_with_tax_euro95": [1542.0, 1540.0]}}),
        ("2026-07-27", {"Prices with taxes": {"EUR_other": [1.0, 1.0]}}),
        ("2026-08-03", {"Prices with taxes": {"ES_price_with_tax_euro95": [1542.0, 1541.0]}})]]
    records = B.bulletin_unpivot(cells_frame(spark, sum(books, [])))
    days = spark.sql("select explode(array(date'2026-07-20', date'2026-07-27', date'2026-08-03')) as drop_date")
    assert B.bulletin_revisions(records, days).count() == 0
