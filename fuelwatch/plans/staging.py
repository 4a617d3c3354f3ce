"""Writing several warehouse tables as one change that survives a crash.

A load first writes what each touched partition will hold into a folder of
its own under ``_pending`` and checks it. Only a folder marked as ready is ever
swapped into the tables. If that breaks off halfway, the next load finds a
ready folder that isn't marked as done and swaps it in again, which gives the
same tables however far the first attempt came.

New rows get the whole numbers after the highest stored id. Each task counts its own
new rows, and the counts of the tasks before it tell where its numbers begin, so
no two rows share an id and none is left out.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelwatch.sources.warehouse import COMPRESSION, Warehouse

# In the order in which they are swapped in.
STAGED_TABLES = ["products", "price_snapshots", "changes"]
READY, DONE = "_READY", "_DONE"
# monotonically_increasing_id counts the rows of a task in its low bits.
TASK_BITS = 33


class StagedLoad:
    """The pending folder of one load."""

    def __init__(self, spark: SparkSession, wh: Warehouse, load_id: str):
        self.spark, self.wh, self.load_id = spark, wh, load_id
        self.folder = f"{wh.root}/_pending/{load_id}"

    def _read(self, part: str) -> DataFrame | None:
        path = f"{self.folder}/{part}"
        return self.spark.read.parquet(path) if self.wh.path_exists(path) else None

    def stage(self, table: str, kept: DataFrame | None, added: DataFrame, top: Column) -> DataFrame:
        """Write the rows that stay or change, and new ones without an id; the table's partitions as they will be.

        ``top`` is the highest id stored so far.
        """
        if kept is not None:
            kept.write.parquet(f"{self.folder}/{table}-kept", compression=COMPRESSION)
        (added.drop("id").withColumn("_top", top).withColumn("_place", F.monotonically_increasing_id())
         .write.parquet(f"{self.folder}/{table}-added", compression=COMPRESSION))
        return self.partitions(table)

    def partitions(self, table: str) -> DataFrame | None:
        """The staged partitions of a table with all ids, or None if the load doesn't touch it."""
        kept, added = self._read(f"{table}-kept"), self._read(f"{table}-added")
        if added is None:
            return kept
        task = F.shiftrightunsigned("_place", TASK_BITS)
        # One row per task that wrote new rows; sending them to all tasks spares a shuffle of the new rows.
        tasks = (added.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_before", F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).drop("_n"))
        within = F.col("_place").bitwiseAND((1 << TASK_BITS) - 1)
        added = (added.withColumn("_task", task).join(F.broadcast(tasks), "_task")
                 .withColumn("id", F.col("_top") + F.col("_before") + within + 1)
                 .drop("_task", "_before", "_place", "_top"))
        return added if kept is None else kept.unionByName(added)

    def write_changes(self, changes: DataFrame) -> None:
        changes.write.parquet(f"{self.folder}/changes-kept")

    def mark(self, name: str) -> None:
        self.wh.touch(f"{self.folder}/{name}")

    def swap_in(self) -> None:
        """Put the staged partitions into the tables; doing it again changes nothing."""
        for table in STAGED_TABLES:
            rows = self.partitions(table)
            if rows is None:
                continue
            # Loads stage prices by period already.
            with self.wh.rows_as_they_lie() if table == "price_snapshots" else nullcontext():
                self.wh.replace_partitions(table, rows)
        self.mark(DONE)


def finish_writes(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Complete the writes that earlier loads began and didn't end; their load ids.

    Folders of earlier loads are left in place. The warehouse must have one
    writer at a time.
    """
    finished = []
    for load_id in wh.list_folder("_pending"):
        staged = StagedLoad(spark, wh, load_id)
        if wh.path_exists(f"{staged.folder}/{READY}") and not wh.path_exists(f"{staged.folder}/{DONE}"):
            staged.swap_in()
            finished.append(load_id)
    return finished
