"""The raw archive: one dated directory per drop, routed by file name.

The listing (path, size, modification time, top-level content keys) is a
DataFrame. On a live archive it comes from :func:`list_archive`, a
``binaryFile`` scan that never reads file bodies; elsewhere it can be any
table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.operators.stations import ENTRY_KEY, USED_FIELDS, distinct_entries

_KNOWN_FILE = r"^raw/[^/]+/(" + "|".join(
    name.replace(".", r"\.") for name in K.RAW_FILE_SOURCES) + r")\z"


class InvalidArchiveError(ValueError):
    """The archive holds a file the loader cannot accept."""


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """List ``<root>/raw/<dir>/<file>`` without reading contents.

    Columns: path (relative, ``raw/...``), size_bytes, modified_at, content_keys (null).
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(f"{base}/raw")
             .select("path", "length", "modificationTime"))
    return files.select(
        F.regexp_extract("path", r"(raw/.*)$", 1).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(None).cast("array<string>").alias("content_keys"))


def routed_source(path_col):
    """Source that a known archive file feeds; null for other files."""
    file_name = F.regexp_extract(path_col, _KNOWN_FILE, 1)
    expr = None
    for name, source in K.RAW_FILE_SOURCES.items():
        expr = (F.when(file_name == name, F.lit(source)) if expr is None
                else expr.when(file_name == name, F.lit(source)))
    return expr


def raw_drop_scan(listing: DataFrame) -> DataFrame:
    """Drops of the archive, one row per known file.

    A known file under a directory that is not a calendar date fails the job
    when the rows are computed. Columns: drop_date, source, path, modified_at,
    size_bytes (and content_keys, kept for the validity checks of the loads).
    """
    known = listing.where(F.col("path").rlike(_KNOWN_FILE))
    drop_date = K.drop_date(F.col("path"))
    # A filter, so that the check also runs when the date isn't selected.
    dated = known.where(F.when(drop_date.isNotNull(), True).otherwise(F.raise_error(F.concat(
        F.lit("drop directory is not a date: "), F.col("path"))).cast("boolean")))
    return dated.select(
        drop_date.alias("drop_date"),
        routed_source(F.col("path")).alias("source"),
        "path", "modified_at", "size_bytes", "content_keys")


def check_station_documents(drops: DataFrame) -> None:
    """Fail naming the first station document whose content lacks the station list."""
    bad = (drops.where((F.col("source") == K.STATION_SOURCE)
                       & ~F.coalesce(F.array_contains("content_keys", K.STATION_LIST_KEY),
                                     F.lit(False)))
           .select("path").orderBy("path").limit(1).collect())
    if bad:
        raise InvalidArchiveError(f"station document without {K.STATION_LIST_KEY}: {bad[0].path}")


def station_feed_scan(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Station entries of every listed feed document, one row per distinct entry.

    Columns: drop_date, source_path, list_pos and the raw strings of the
    fields the loader reads, exactly as stored.
    """
    drops = raw_drop_scan(listing).where(F.col("source") == K.STATION_SOURCE)
    check_station_documents(drops)
    return (distinct_entries(feed)
            .join(drops.select(F.col("path").alias("source_path"), "drop_date"),
                  "source_path", "inner")
            .select("drop_date", *ENTRY_KEY, *USED_FIELDS))
