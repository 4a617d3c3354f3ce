"""Loading bulletin workbooks by what they change.

Every workbook restates the whole weekly history, and nearly all of it is as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.operators import bulletin as B
from fuelwatch.plans.loads import ArchiveInputs, apply_load, attempted_drops, drop_plan, materialise, restrict
from fuelwatch.sources.archive import raw_drop_scan
from fuelwatch.sources.warehouse import Warehouse

PRICES = ["price_eur", "price_pre_tax_eur"]


def week_differences(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """How each workbook differs from the history just before it, week by week.

    ``merged``: the merged keys of successive workbooks (drop_date, country, category, week, with_tax, wo_tax).
    ``stored``: external_id, week, both prices and the drop that wrote them; a
    workbook older than that drop changes nothing. Columns: drop_date, week, n_added, n_changed.
    """
    restated = merged.where(F.col("with_tax").isNotNull() & F.col("week").isNotNull()).select(
        "drop_date", "week", F.concat("country", F.lit(":"), "category").alias("external_id"),
        F.struct(F.col("with_tax").alias("price_eur"), F.col("wo_tax").alias("price_pre_tax_eur")).alias("price"))
    held = stored.select("external_id", "week", F.struct(*PRICES).alias("held"), F.col("drop_date").alias("held_drop"))
    key = Window.partitionBy("external_id", "week").orderBy("drop_date")
    compared = (restated.join(held, ["external_id", "week"], "left")
                .where(F.col("held_drop").isNull() | (F.col("drop_date") >= F.col("held_drop")))
                .withColumn("before", F.coalesce(F.lag("price").over(key), "held")))
    added = F.col("before").isNull()
    return (compared.groupBy("drop_date", "week")
            .agg(F.count_if(added).alias("n_added"), F.count_if(~added & (F.col("price") != F.col("before"))).alias("n_changed"))
            .where("n_added + n_changed > 0"))


def load_changed_weeks(spark: SparkSession, wh: Warehouse, inputs: ArchiveInputs) -> DataFrame:
    """Load the listed workbooks in order of date, and write only weeks that they add or revise.

    Every workbook gets a run. The first invalid one ends the load. Returns what each changed, as
    :func:`week_differences`. A price that is restated unchanged keeps the date of the
    workbook that first gave it, so workbooks should come in ascending order.
    """
    books = raw_drop_scan(inputs.listing).where(F.col("source") == K.BULLETIN_SOURCE)
    inputs, made = restrict(inputs, books), []
    applied = attempted_drops(drop_plan(inputs)).where(F.col("status") == "ok").select(F.col("path").alias("source_path"))
    merged = B.tax_kind_merge(inputs.cells.join(applied, "source_path", "left_semi"))
    products = wh.read("products").select(F.col("id").alias("product_id"), "external_id", "source_id")
    names = wh.read("sources").where(F.col("name") == K.BULLETIN_SOURCE).select(F.col("id").alias("source_id"))
    stored = (wh.read("price_snapshots").select("product_id", F.col("collected_at").alias("week"), *PRICES, "drop_date")
              .join(products.join(names, "source_id", "left_semi"), "product_id"))
    # Fixed before the load changes the history it compares with.
    result = materialise(spark, wh, week_differences(merged, stored), "changed-weeks", made)
    rows = result.collect()  # one for each changed week
    apply_load(spark, wh, inputs, only_changes=True)
    wh.remove_scratch(made)
    return spark.createDataFrame(rows, result.schema)
