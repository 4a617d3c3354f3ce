"""The three marts and daily coverage summaries as stored tables that follow the loads.

Every load notes the days whose prices it changed and the products that it
labelled anew (the table ``changes``). A refresh computes only those days and
the days on which such a product has a price, and rewrites those of them
whose figures differ from the stored ones. It may follow one load or many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.operators.marts import Marts
from fuelwatch.operators.status import coverage_days
from fuelwatch.plans.loads import materialise
from fuelwatch.sources.warehouse import PARTITIONS, Warehouse

MARTS = {
    "mart_price_history": Marts.mart_price_history,
    "mart_regional_spread": Marts.mart_regional_spread,
    "mart_spain_vs_eu": Marts.mart_spain_vs_eu,
    "coverage_days": lambda marts: coverage_days(marts.station_facts),
}


def refresh_marts(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Bring the stored marts of ``wh`` up to date; the number of days rewritten in each.

    The first refresh computes them whole. One that breaks off is made up for by the next.
    """
    loads = wh.list_folder("changes")
    followed = {row.load_id for row in wh.read("mart_refreshes").select("load_id").collect()}
    due = [name.removeprefix("load_id=") for name in loads if name.startswith("load_id=")]
    due = [load_id for load_id in due if load_id not in followed]
    whole = not all(wh.exists(mart) for mart in MARTS)
    if not due and not whole:
        return dict.fromkeys(MARTS, 0)

    sources, products, _, _ = wh.stored_view()
    snapshots = wh.read("price_snapshots")
    if not whole:
        days = changed_days(wh.read("changes").where(F.col("load_id").isin(due)), snapshots)
        snapshots = of_days(snapshots, days)
    marts, made = Marts(sources, products, snapshots), []
    # Prices are joined with their products once for all marts.
    marts.station_facts = materialise(spark, wh, marts.station_facts, "refresh-facts", made)
    rewritten = {mart: replace_changed_days(spark, wh, mart, compute(marts), made) for mart, compute in MARTS.items()}
    wh.remove_scratch(made)
    if due:
        wh.replace_partitions("mart_refreshes", spark.createDataFrame([(1, load_id) for load_id in due], "version bigint, load_id string"))
    return rewritten


def changed_days(changes: DataFrame, snapshots: DataFrame) -> list:
    """Days that changes may have touched: at most one for each calendar day with prices."""
    relabelled = changes.where("relabelled_id is not null").select(F.col("relabelled_id").alias("product_id")).distinct()
    days = changes.select(F.col("changed_day").alias("day")).union(
        snapshots.join(relabelled, "product_id", "left_semi").select("collected_at"))
    return [row.day for row in days.where("day is not null").distinct().collect()]


def of_days(snapshots: DataFrame, days: list) -> DataFrame:
    """Prices of these days, of every source, read from the partitions that can hold them."""
    periods = sorted({*days, *(day.replace(day=1) for day in days), *(day.replace(month=1, day=1) for day in days)})
    return snapshots.where(F.col("period").isin(periods) & F.col("collected_at").isin(days))


def replace_changed_days(spark: SparkSession, wh: Warehouse, mart: str, rows: DataFrame, made: list[str]) -> int:
    """Write those days of a mart whose rows differ from the stored ones."""
    [day] = PARTITIONS[mart]
    stored = wh.read(mart)
    rows = materialise(spark, wh, rows.select(stored.columns), f"refresh-{mart}", made)

    def digest(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy(day).agg(F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*stored.columns))).alias(name))

    differ = (digest(rows, "new").join(digest(stored, "old"), day, "left")
              .where(~F.col("new").eqNullSafe(F.col("old"))).select(day).collect())
    if differ:
        wh.replace_partitions(mart, rows.where(F.col(day).isin([row[0] for row in differ])))
    return len(differ)
