"""The warehouse: four Parquet tables written and read with declared schemas.

Layout under one root folder:

* ``sources``          small, rewritten whole when a source is added;
* ``products``         partitioned by ``source_id``;
* ``price_snapshots``  partitioned by ``source_id`` and ``period`` (the
  collection day for stations, the year for the bulletin), so a daily station
  load rewrites one day of one source;
* ``quarantine``       unusable entries of station drops that failed to load;
* ``changes``          for each load, the days whose prices it changed and the
  products it labelled anew, from which the stored marts (``mart_...``, by day)
  are brought up to date; ``mart_refreshes`` names the loads they follow;
* ``runs``             the load journal, partitioned by ``load_id`` so that a
  retried load (or a replayed stream batch) replaces its own rows instead of
  adding copies; each row names the file it is about and when that was written.

Products and snapshots also carry ``drop_date``, the drop that last wrote
the row: a merge replaces a row only with data from the same or a newer
drop, which makes loads order-independent and idempotent. Merges rewrite
only the partitions they touch, with dynamic partition overwrite; Parquet
has no in-place update.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelwatch.schemas import PRICE, PRODUCTS, RUNS, SNAPSHOTS, SOURCES

WAREHOUSE_SCHEMAS = {
    "sources": SOURCES,
    "products": T.StructType(PRODUCTS.fields + [
        T.StructField("drop_date", T.DateType())]),
    "price_snapshots": T.StructType(SNAPSHOTS.fields + [
        T.StructField("drop_date", T.DateType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("period", T.DateType())]),
    "runs": T.StructType(RUNS.fields + [
        T.StructField("path", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("load_id", T.StringType())]),
    "changes": T.StructType([
        T.StructField("source_id", T.LongType()),
        T.StructField("changed_day", T.DateType()),
        T.StructField("relabelled_id", T.LongType()),
        T.StructField("load_id", T.StringType())]),
}
_TEXT, _COUNT, _DAY = T.StringType(), T.LongType(), T.DateType()
# Tables computed from the others.
DERIVED = {
    "mart_refreshes": {"version": _COUNT, "load_id": _TEXT},
    "mart_price_history": {"series": _TEXT, "country": _TEXT, "category": _TEXT, "price_date": _DAY, "price_eur": PRICE,
                           "price_pre_tax_eur": PRICE, "n_products": _COUNT},
    "mart_regional_spread": {"dimension": _TEXT, "name": _TEXT, "category": _TEXT, "price_date": _DAY, "avg_price_eur": PRICE,
                             "min_price_eur": PRICE, "max_price_eur": PRICE, "n_stations": _COUNT},
    "mart_spain_vs_eu": {"week": _DAY, "country": _TEXT, "category": _TEXT, "price_eur": PRICE, "price_pre_tax_eur": PRICE,
                         "tax_share": T.DecimalType(15, 3)},
    "coverage_days": {"day": _DAY, "points": _COUNT, "stations": T.BinaryType()},
}
WAREHOUSE_SCHEMAS |= {table: T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
                      for table, columns in DERIVED.items()}
PARTITIONS = {
    "sources": [],
    "products": ["source_id"],
    "price_snapshots": ["source_id", "period"],
    "runs": ["load_id"],
    "changes": ["load_id"],
    "mart_refreshes": ["load_id"],
    "mart_price_history": ["price_date"],
    "mart_regional_spread": ["price_date"],
    "mart_spain_vs_eu": ["week"],
    "coverage_days": ["day"],
}
# Column order as stored (partition columns last, as Spark writes them).
_ORDER = {
    name: [f.name for f in schema.fields if f.name not in PARTITIONS[name]] + PARTITIONS[name]
    for name, schema in WAREHOUSE_SCHEMAS.items()
}


# Snapshot partition granularity per source. Station prices arrive one drop
# (one collection day) at a time, so a daily load rewrites exactly one day
# partition; the weekly bulletin, restated whole by every workbook, is kept
# in yearly partitions.
PERIOD_UNITS = {"fuel_es": "day", "eu_bulletin": "year"}


def period_of(collected_at, source):
    """Partition period of a snapshot: its day, or the first day of its year or month."""
    expr = None
    for name, unit in PERIOD_UNITS.items():
        value = collected_at if unit == "day" else F.trunc(collected_at, unit)
        expr = (F.when(source == name, value) if expr is None
                else expr.when(source == name, value))
    return expr.otherwise(F.trunc(collected_at, "month"))


# Packs tables and intermediates tighter than Spark's default does.
COMPRESSION = "zstd"
_EPOCH = dt.date(1970, 1, 1)
# Compressed prices that a task can sort in memory.
SORTED_BYTES = "16m"


class Warehouse:
    """Read, write and merge the four tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lay_out = True

    # -------------------------------------------------------------- paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def scratch(self, label: str) -> str:
        """A folder for intermediates of one load, under this warehouse's root."""
        return f"{self.root}/_scratch/{label}"

    def remove_scratch(self, paths: list[str]) -> None:
        """Delete scratch and pending folders this process created (never anything else)."""
        fs, jvm = self._fs()
        for path in paths:
            if path.startswith((f"{self.root}/_scratch/", f"{self.root}/_pending/")):
                fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)

    def path_exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))

    def exists(self, name: str) -> bool:
        return self.path_exists(self.path(name))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path)).close()

    def list_folder(self, name: str) -> list[str]:
        """Names in a folder under the root, in order; none if there is no such folder."""
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    # -------------------------------------------------------------- reads
    def read(self, name: str) -> DataFrame:
        """The table with its declared schema; an unwritten table reads as empty."""
        schema = WAREHOUSE_SCHEMAS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema).select(*_ORDER[name])
        return (self.spark.read.schema(schema)
                .option("basePath", self.path(name))
                .parquet(self.path(name))
                .select(*_ORDER[name]))

    # -------------------------------------------------------------- writes
    @contextmanager
    def rows_as_they_lie(self) -> Iterator[None]:
        """Write without a shuffle meanwhile, from files whose rows lie together by partition.

        Each task reads little, since it sorts its rows by partition.
        """
        setting = "spark.sql.files.maxPartitionBytes"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, SORTED_BYTES)
        self._lay_out = False
        try:
            yield
        finally:
            self._lay_out = True
            self.spark.conf.set(setting, before)

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """Cast to the declared schema and lay rows out for the write.

        The rebalance hint hashes rows on the partition columns and lets
        adaptive execution split oversized partitions and merge small ones,
        so each table partition gets a few well-sized files, whether it holds
        one week of a country or a month of every station.

        Dates of a price are sent as their distance from its period. That is mostly the
        same number, so it takes less room than another date.
        """
        schema = WAREHOUSE_SCHEMAS[name]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schema.fields]).select(*_ORDER[name])
        if not (PARTITIONS[name] and self._lay_out):
            return out
        dates = ["collected_at", "drop_date"] if name == "price_snapshots" else []
        start = F.coalesce("period", F.lit(_EPOCH)) if dates else None
        sent = out.withColumns({date: F.datediff(date, start) for date in dates}).hint("rebalance", *PARTITIONS[name])
        return sent.withColumns({date: F.date_add(start, F.col(date)) for date in dates})

    def replace(self, name: str, df: DataFrame) -> None:
        """Write the whole table (first write, or a table without partitions)."""
        writer = self._conform(name, df).write.mode("overwrite").option("compression", COMPRESSION)
        if PARTITIONS[name]:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite exactly the partitions present in ``df``, keeping all others.

        Dynamic overwrite writes new files to a staging folder and swaps
        partitions only when every task has committed, so the old files stay
        readable for retried tasks of the same job.
        """
        if not self.exists(name):
            self.replace(name, df)
            return
        (self._conform(name, df).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(*PARTITIONS[name])
         .parquet(self.path(name)))

    # -------------------------------------------------------------- import
    def import_stored(self, sources: DataFrame, products: DataFrame, snapshots: DataFrame,
                      runs: DataFrame) -> None:
        """Write stored tables (as a past load left them) into this warehouse."""
        self.replace("sources", sources)
        self.replace("products", products.withColumn("drop_date", F.lit(None).cast("date")))
        owners = (products.select(F.col("id").alias("product_id"), "source_id")
                  .join(sources.select(F.col("id").alias("source_id"),
                                       F.col("name").alias("_source")), "source_id", "left"))
        self.replace("price_snapshots",
                     snapshots.join(owners, "product_id", "left")
                     .withColumn("drop_date", F.lit(None).cast("date"))
                     .withColumn("period", period_of(F.col("collected_at"), F.col("_source"))))
        self.replace("runs", runs.select("*", F.lit(None).alias("path"), F.lit(None).alias("file_time"),
                                         F.lit("stored").alias("load_id")))

    def stored_view(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The four tables without the warehouse's bookkeeping columns."""
        return (self.read("sources"),
                self.read("products").select(*[f.name for f in PRODUCTS.fields]),
                self.read("price_snapshots").select(*[f.name for f in SNAPSHOTS.fields]),
                self.read("runs").select(*[f.name for f in RUNS.fields]))

    def snapshot_keys(self) -> DataFrame:
        """Stored snapshots by natural key: source, external_id, collected_at and prices."""
        sources = self.read("sources").select(F.col("id").alias("source_id"),
                                              F.col("name").alias("source"))
        products = self.read("products").select(F.col("id").alias("product_id"),
                                                "source_id", "external_id")
        return (self.read("price_snapshots")
                .select("product_id", "collected_at", "price_eur", "price_pre_tax_eur",
                        "is_available")
                .join(products, "product_id", "inner")
                .join(sources, "source_id", "inner")
                .select("source", "external_id", "collected_at", "price_eur",
                        "price_pre_tax_eur", "is_available"))

    def product_keys(self) -> DataFrame:
        """Stored products by natural key, with their attributes spread out."""
        sources = self.read("sources").select(F.col("id").alias("source_id"),
                                              F.col("name").alias("source"))
        return (self.read("products").join(sources, "source_id", "inner")
                .select("source", "external_id", "category", "title", "attrs.brand",
                        "attrs.province", "attrs.municipality", "attrs.address",
                        "attrs.lat", "attrs.lon", "attrs.country", "first_seen_at"))
