"""Bulletin workbook operators: from typed cells to weekly country prices.

A workbook restates the whole weekly history in two wide sheets (with and
without taxes). The cells arrive long, one row per cell, so the layout is
data: price columns are found from row-0 headers and weeks from column-0
date cells, then prices are joined to both. Each workbook is merged on its
own; grouping keys are (workbook, country, fuel, week), never a whole sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.functions import values as V

# Row-0 header of a country price column: two capitals, tax kind, fuel.
PRICE_HEADER = r"^([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)\z"
FIRST_DATA_ROW = 3
# Per 1000 l: from here on a price per litre rounds to more than seven integer digits.
FIRST_OVERSIZED = 9_999_999_999.5


def _sheet_kind(sheet):
    expr = None
    for name, kind in K.BULLETIN_SHEETS.items():
        expr = (F.when(sheet == name, F.lit(kind)) if expr is None
                else expr.when(sheet == name, F.lit(kind)))
    return expr


def _fuel_category(fuel):
    expr = None
    for name, category in K.BULLETIN_FUELS.items():
        expr = (F.when(fuel == name, F.lit(category)) if expr is None
                else expr.when(fuel == name, F.lit(category)))
    return expr


def price_sheets(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("sheet").isin(list(K.BULLETIN_SHEETS)))


def bulletin_price_columns(cells: DataFrame) -> DataFrame:
    """Price columns of each sheet. The tax kind comes from the sheet, not the header.

    Columns: source_path, sheet, col_idx, country, category, price_kind.
    """
    text = F.col("text_value")
    return (price_sheets(cells)
            .where((F.col("row_idx") == 0) & (F.col("cell_type") == "s") & text.rlike(PRICE_HEADER))
            .select("source_path", "sheet", "col_idx",
                    F.regexp_extract(text, PRICE_HEADER, 1).alias("country"),
                    _fuel_category(F.regexp_extract(text, PRICE_HEADER, 3)).alias("category"),
                    _sheet_kind(F.col("sheet")).alias("price_kind")))


def observation_date(cells: DataFrame) -> DataFrame:
    """Week of each data row: the date cell in column 0, without its time.

    Columns: source_path, sheet, row_idx, drop_date, obs_date.
    """
    return (price_sheets(cells)
            .where((F.col("col_idx") == 0) & (F.col("row_idx") >= FIRST_DATA_ROW)
                   & (F.col("cell_type") == "d"))
            .select("source_path", "sheet", "row_idx",
                    K.drop_date(F.col("source_path")).alias("drop_date"),
                    F.to_date("date_value").alias("obs_date")))


def price_cells(cells: DataFrame) -> DataFrame:
    """Numeric cells of data rows and price columns, with their week and key.

    Columns: source_path, sheet, row_idx, col_idx, num_value, country,
    category, price_kind, week, price_per_litre.
    """
    columns = bulletin_price_columns(cells)
    weeks = observation_date(cells).select("source_path", "sheet", "row_idx",
                                           F.col("obs_date").alias("week"))
    numbers = (price_sheets(cells)
               .where((F.col("cell_type") == "n") & (F.col("row_idx") >= FIRST_DATA_ROW))
               .select("source_path", "sheet", "row_idx", "col_idx", "num_value"))
    return (numbers
            .join(columns, ["source_path", "sheet", "col_idx"], "inner")
            .join(weeks, ["source_path", "sheet", "row_idx"], "inner")
            .withColumn("price_per_litre", V.per_litre(F.col("num_value"))))


def books_with_oversized_prices(cells: DataFrame) -> DataFrame:
    """Workbooks holding a price that the stored type can't hold. Columns: source_path."""
    return (price_cells(cells).where(~(F.abs("num_value") < FIRST_OVERSIZED))
            .select("source_path").distinct())


def per_litre_price(cells: DataFrame) -> DataFrame:
    """Columns: source_path, sheet, row_idx, col_idx, num_value, price_per_litre."""
    return price_cells(cells).select("source_path", "sheet", "row_idx", "col_idx",
                                     "num_value", "price_per_litre")


def bulletin_unpivot(cells: DataFrame) -> DataFrame:
    """One record per workbook, country, fuel, week and price kind.

    Several cells for one key: the highest row, then column, wins.
    Columns: drop_date, country, category, week, price_kind, price_per_litre
    (plus source_path).
    """
    return (price_cells(cells)
            .groupBy("source_path", "country", "category", "week", "price_kind")
            .agg(F.max_by("price_per_litre", F.struct("row_idx", "col_idx"))
                 .alias("price_per_litre"))
            .select(K.drop_date(F.col("source_path")).alias("drop_date"), "source_path",
                    "country", "category", "week", "price_kind", "price_per_litre"))


def tax_kind_merge(cells: DataFrame) -> DataFrame:
    """With-tax and pre-tax prices side by side per workbook, country, fuel and week.

    One aggregation does both the per-kind winner choice and the pivot:
    ``max_by`` ignores rows whose ordering value is null, so each kind picks
    its own highest (row, column) cell.
    Columns: drop_date, country, category, week, with_tax, wo_tax (plus source_path).
    """
    order = F.struct("row_idx", "col_idx")
    kind = F.col("price_kind")
    return (price_cells(cells)
            .groupBy("source_path", "country", "category", "week")
            .agg(F.max_by("price_per_litre", F.when(kind == "with_tax", order)).alias("with_tax"),
                 F.max_by("price_per_litre", F.when(kind == "wo_tax", order)).alias("wo_tax"))
            .select(K.drop_date(F.col("source_path")).alias("drop_date"), "source_path",
                    "country", "category", "week", "with_tax", "wo_tax"))


def bulletin_products(merged: DataFrame) -> DataFrame:
    """One product per distinct country and fuel with a record of either kind.

    Columns: external_id, country, category, title.
    """
    return (merged.select("country", "category").distinct()
            .select(F.concat("country", F.lit(":"), "category").alias("external_id"),
                    "country", "category",
                    K.bulletin_title(F.col("country"), F.col("category")).alias("title")))


def bulletin_snapshot_gate(merged: DataFrame) -> DataFrame:
    """Keys with a with-tax price become snapshots; the others are skipped.

    Columns: drop_date, country, category, week, price_eur, price_pre_tax_eur, kept
    (plus source_path).
    """
    kept = F.col("with_tax").isNotNull()
    return merged.select("drop_date", "source_path", "country", "category", "week",
                         F.col("with_tax").alias("price_eur"),
                         F.col("wo_tax").alias("price_pre_tax_eur"),
                         kept.alias("kept"))


def gate_counts(gate: DataFrame) -> DataFrame:
    """Per workbook: kept and skipped key counts. Columns: source_path, items_ok, items_failed."""
    return gate.groupBy("source_path").agg(
        F.count_if(F.col("kept")).alias("items_ok"),
        F.count_if(~F.col("kept")).alias("items_failed"))


def bulletin_revisions(records: DataFrame, books: DataFrame) -> DataFrame:
    """Published prices that the next workbook changed.

    ``books`` has the drop_date of every workbook, also of those without a
    price record, whose neighbours are then not compared. Workbooks are ordered by drop date; the window runs over one row per
    workbook, so it stays small whatever the history length. Each workbook
    is then joined to the one before it on the full record key.
    Columns: drop_date, previous_drop_date, country, category, week,
    price_kind, previous_price, price.
    """
    pairs = books.select("drop_date").distinct().select(
        "drop_date",
        F.lag("drop_date").over(Window.orderBy("drop_date")).alias("previous_drop_date"))
    key = ["country", "category", "week", "price_kind"]
    current = records.select("drop_date", *key, F.col("price_per_litre").alias("price"))
    previous = records.select(F.col("drop_date").alias("previous_drop_date"), *key,
                              F.col("price_per_litre").alias("previous_price"))
    return (current
            .join(pairs.where(F.col("previous_drop_date").isNotNull()), "drop_date", "inner")
            .join(previous, ["previous_drop_date", *key], "inner")
            .where(~F.col("price").eqNullSafe(F.col("previous_price")))
            .select("drop_date", "previous_drop_date", *key, "previous_price", "price"))
