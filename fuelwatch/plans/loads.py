"""Loading raw drops into the warehouse, from one drop to a whole archive.

Every load, whatever its size, runs the same plan:

1. ``drop_plan``: one row per listed drop file with its validity and journal
   counts. It is small (one row per file) and built from aggregations that
   are partial before their shuffle.
2. Processing order is (drop date, stations before bulletin). The first
   invalid drop stops the load: it is journalled as failed, and it and every
   later drop add nothing.
3. All applied drops are reduced at once, newest drop wins per key. Station
   snapshots are already unique per (station, fuel, day), so only products and
   the bulletin's restated weeks are reduced with ``max_by`` on their key. Station
   prices are shuffled once, to meet their products' ids and to lie together by week.
4. Every drop gets a run that is open until the load ends. The merged
   partitions of all tables are written aside and checked, then swapped in
   together (:mod:`fuelwatch.plans.staging`).

Because rows carry the drop that wrote them, and a merge never lets an
older drop overwrite a newer one, repeating a load or applying drops in
another order leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.operators import bulletin as B
from fuelwatch.operators import merge as MG
from fuelwatch.operators import quality as Q
from fuelwatch.operators import stations as S
from fuelwatch.plans.staging import READY, StagedLoad, finish_writes
from fuelwatch.schemas import ATTRS, SOURCES
from fuelwatch.sources.archive import raw_drop_scan
from fuelwatch.sources.warehouse import COMPRESSION, PARTITIONS, Warehouse, period_of

log = logging.getLogger(__name__)

# Base URLs recorded for the two sources when they are first added.
DEFAULT_BASE_URLS = {
    K.STATION_SOURCE: "https://fuel-api.example/rest/prices/stations/",
    K.BULLETIN_SOURCE: "https://energy-bulletin.example/data-and-analysis/weekly-bulletin_en",
}

# Up to so many requested drops are named in the scan's filter.
MOST_LITERAL_PATHS = 1000


@dataclass
class ArchiveInputs:
    """An archive: its listing and the flattened contents of its files."""

    listing: DataFrame   # path, size_bytes, modified_at, content_keys
    feed: DataFrame      # station entries, by source_path
    cells: DataFrame     # workbook cells, by source_path
    repeated: DataFrame | None = None  # cells of stations that a document lists twice, if they are known


@dataclass
class LoadResult:
    """What a load did: its journal rows and the drop that stopped it, if any."""

    runs: DataFrame
    first_invalid: tuple[dt.date, str, str] | None
    load_id: str


def _order(by_arrival: bool = False):
    """Processing order: drop date, stations first; or arrival time, then path."""
    rank = F.when(F.col("source") == K.STATION_SOURCE, F.lit(0)).otherwise(F.lit(1))
    if by_arrival:
        return F.struct("modified_at", "path")
    return F.struct(F.col("drop_date").alias("d"), rank.alias("r"))


def drop_plan(inputs: ArchiveInputs, by_arrival: bool = False) -> DataFrame:
    """One row per drop file: validity and the counts its journal row reports.

    Columns: drop_date, source, path, modified_at, status ('ok' or 'failed'),
    reason, items_ok, items_failed, run_key.
    """
    drops = raw_drop_scan(inputs.listing)
    keys = F.coalesce(F.col("content_keys"), F.array().cast("array<string>"))
    has_list = F.array_contains(keys, K.STATION_LIST_KEY)
    has_sheets = F.lit(True)
    for sheet in K.BULLETIN_SHEETS:
        has_sheets = has_sheets & F.array_contains(keys, sheet)

    bad_entries = S.invalid_station_drops(inputs.feed).select(
        F.col("source_path").alias("path"), F.lit(True).alias("_bad"))
    station_counts = S.priced_pair_counts(inputs.feed, inputs.repeated).select(
        F.col("source_path").alias("path"), F.col("items_ok").alias("_st_ok"))
    gate = B.gate_counts(B.bulletin_snapshot_gate(B.tax_kind_merge(inputs.cells))).select(
        F.col("source_path").alias("path"), F.col("items_ok").alias("_bl_ok"),
        F.col("items_failed").alias("_bl_failed"))

    oversized = B.books_with_oversized_prices(inputs.cells).select(
        F.col("source_path").alias("path"), F.lit(True).alias("_oversized"))

    is_station = F.col("source") == K.STATION_SOURCE
    reason = (F.when(is_station & ~has_list, F.lit("no station list"))
              .when(is_station & F.col("_bad").isNotNull(), F.lit("unusable station entries"))
              .when(~is_station & ~has_sheets, F.lit("price sheet missing"))
              .when(F.col("_oversized").isNotNull(), F.lit("price too large")))
    planned = (drops
               .join(bad_entries, "path", "left")
               .join(station_counts, "path", "left")
               .join(gate, "path", "left")
               .join(oversized, "path", "left")
               .withColumn("reason", reason))
    failed = F.col("reason").isNotNull()
    return planned.select(
        "drop_date", "source", "path", "modified_at",
        F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        "reason",
        F.when(failed, F.lit(0)).when(is_station, F.coalesce("_st_ok", F.lit(0)))
         .otherwise(F.coalesce("_bl_ok", F.lit(0))).cast("bigint").alias("items_ok"),
        F.when(failed | is_station, F.lit(0)).otherwise(F.coalesce("_bl_failed", F.lit(0)))
         .cast("bigint").alias("items_failed"),
        _order(by_arrival).alias("run_key"))


def restrict(inputs: ArchiveInputs, drops: DataFrame) -> ArchiveInputs:
    """Only the listed drop files and their contents.

    The paths of a few drops become a literal ``IN`` filter that Parquet pushes
    into the scan and uses to skip row groups of other drops. More than
    ``MOST_LITERAL_PATHS`` are joined instead.
    """
    wanted = drops.select("path").distinct()
    paths = sorted(r.path for r in wanted.limit(MOST_LITERAL_PATHS + 1).collect())
    if len(paths) > MOST_LITERAL_PATHS:
        sources = wanted.withColumnRenamed("path", "source_path")
        return ArchiveInputs(inputs.listing.join(wanted, "path", "left_semi"),
                             inputs.feed.join(sources, "source_path", "left_semi"),
                             inputs.cells.join(sources, "source_path", "left_semi"))
    return ArchiveInputs(inputs.listing.where(F.col("path").isin(paths)),
                         inputs.feed.where(F.col("source_path").isin(paths)),
                         inputs.cells.where(F.col("source_path").isin(paths)))


def attempted_drops(plan: DataFrame) -> DataFrame:
    """Drops up to and including the first failed one, in processing order."""
    first_bad = plan.where(F.col("status") == "failed").select(F.min("run_key")).scalar()
    return plan.where(first_bad.isNull() | (F.col("run_key") <= first_bad))


def first_invalid(plan: DataFrame) -> tuple[dt.date, str, str] | None:
    """The drop that stops the load (one row at most is brought back)."""
    row = (plan.where(F.col("status") == "failed")
           .orderBy("run_key").select("drop_date", "source", "reason").limit(1).collect())
    return (row[0].drop_date, row[0].source, row[0].reason) if row else None


def applied_contents(inputs: ArchiveInputs, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Station prices and merged bulletin keys of the applied drops.

    Station rows: one per (drop, station), as :func:`stations.station_prices_wide`.
    Bulletin rows: drop_date, external_id, country, category, week, with_tax, wo_tax.
    """
    station_paths = applied.where(F.col("source") == K.STATION_SOURCE).select(
        F.col("path").alias("source_path"))
    book_paths = applied.where(F.col("source") == K.BULLETIN_SOURCE).select(
        F.col("path").alias("source_path"))
    priced = S.station_prices_wide(
        inputs.feed.join(station_paths, "source_path", "left_semi"), exclude_invalid=False,
        repeated=inputs.repeated)
    merged = (B.tax_kind_merge(inputs.cells.join(book_paths, "source_path", "left_semi"))
              .select("drop_date", F.concat("country", F.lit(":"), "category").alias("external_id"),
                      "country", "category", "week", "with_tax", "wo_tax"))
    return priced, merged


def quarantine_failed(wh: Warehouse, inputs: ArchiveInputs, attempted: DataFrame) -> None:
    """Append the unusable entries of failed station drops to the quarantine side table."""
    failed = attempted.where((F.col("status") == "failed")
                             & (F.col("source") == K.STATION_SOURCE)).select(
        F.col("path").alias("source_path"))
    rows = S.feed_quarantine(inputs.feed.join(failed, "source_path", "left_semi"))
    (rows.hint("rebalance", "drop_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("drop_date")
     .parquet(wh.path("quarantine")))


def incoming_rows(priced: DataFrame, merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newest-wins products of the applied drops and snapshots of the workbooks, by source name.

    Products: source, external_id, category, title, attrs, drop_date.
    Snapshots: source, external_id, collected_at, price_eur, price_pre_tax_eur, drop_date.
    Products and restated bulletin weeks keep their newest drop
    through ``max_by``. Stations are first reduced to their distinct attributes with the
    newest day of each, by hashing and without sorting every price. A price
    whose date cell is empty belongs to no day and isn't stored. Station prices are unique per
    (station, fuel, day) already; :func:`merge.station_snapshots` makes their snapshots.
    """
    st_products = (S.newest_labels(priced)
                   .groupBy("external_id")
                   .agg(F.max_by(F.struct("category", "title", "attrs", "drop_date"),
                                 "drop_date").alias("p"))
                   .select(F.lit(K.STATION_SOURCE).alias("source"), "external_id", "p.*"))
    country_attrs = F.struct(*[(F.col("p.country") if f.name == "country"
                                else F.lit(None).cast(f.dataType)).alias(f.name)
                               for f in ATTRS.fields])
    bl_products = (merged
                   .groupBy("external_id")
                   .agg(F.max_by(F.struct("category", "country", "drop_date"), "drop_date")
                        .alias("p"))
                   .select(F.lit(K.BULLETIN_SOURCE).alias("source"), "external_id",
                           "p.category",
                           K.bulletin_title(F.col("p.country"), F.col("p.category")).alias("title"),
                           country_attrs.alias("attrs"), "p.drop_date"))
    bl_snaps = (merged.where(F.col("with_tax").isNotNull() & F.col("week").isNotNull())
                .groupBy("external_id", F.col("week").alias("collected_at"))
                .agg(F.max_by(F.struct(F.col("with_tax").alias("price_eur"),
                                       F.col("wo_tax").alias("price_pre_tax_eur"),
                                       "drop_date"), "drop_date").alias("s"))
                .select(F.lit(K.BULLETIN_SOURCE).alias("source"), "external_id",
                        "collected_at", "s.*"))
    return st_products.unionByName(bl_products), bl_snaps


def _touched(df: DataFrame, part_cols: list[str]) -> list[tuple]:
    """Distinct partition values of incoming rows (bounded by sources x months)."""
    return [tuple(r) for r in df.select(*part_cols).distinct().collect()]


def _partition_filter(values: list[tuple], part_cols: list[str]):
    """Predicate on partition columns selecting exactly the given partitions."""
    if not values:
        return F.lit(False)
    by_first: dict = {}
    for v in values:
        by_first.setdefault(v[0], set()).add(v[1:] if len(v) > 1 else ())
    pred = None
    for first, rest in by_first.items():
        cond = F.col(part_cols[0]) == F.lit(first)
        if len(part_cols) > 1:
            cond = cond & F.col(part_cols[1]).isin([r[0] for r in rest])
        pred = cond if pred is None else (pred | cond)
    return pred


def apply_load(spark: SparkSession, wh: Warehouse, inputs: ArchiveInputs,
               drops: DataFrame | None = None, load_id: str | None = None,
               base_urls: dict[str, str] | None = None, by_arrival: bool = False,
               only_changes: bool = False) -> LoadResult:
    """Load the listed drops (or the subset ``drops`` of them) into ``wh``.

    Drops are processed by date, stations first, unless ``by_arrival``
    orders them by modification time (a stream of arriving files). Reusing a
    ``load_id`` replaces that load's journal rows instead of adding more.
    With ``only_changes``, prices that are stored already are passed over, and
    partitions without a new one aren't written.

    An error before the tables are touched leaves them as they were, and the
    runs as failed. If the load breaks off later, its runs stay open as
    ``running``; the next load completes the tables, and
    :func:`fuelwatch.plans.recovery.recover_loads` also settles the runs.
    """
    started = dt.datetime.now(dt.timezone.utc)
    load_id = load_id or f"load-{uuid.uuid4().hex[:12]}"
    finish_writes(spark, wh)
    if drops is not None:
        inputs = restrict(inputs, drops)

    # 1. sources that are missing, and an open run for every drop
    sources = loaded_sources(spark, wh, base_urls)
    listed = raw_drop_scan(inputs.listing).withColumn("run_key", _order(by_arrival))
    opened = journal_rows(wh, with_counts(listed, "running"), sources, started, None, load_id)
    wh.replace_partitions("runs", opened)

    made: list[str] = []
    attempted = with_counts(listed, "failed")
    try:
        # Counts and prices both need them.
        inputs = replace(inputs, repeated=materialise(
            spark, wh, S.repeated_cells(inputs.feed, S.STATION_KEY), f"repeated-{load_id}", made))
        plan = materialise(spark, wh, drop_plan(inputs, by_arrival), f"plan-{load_id}", made)
        attempted = attempted_drops(plan)
        stop = first_invalid(plan)
        if stop:
            log.warning("load stops at invalid drop %s %s: %s", *stop)
            quarantine_failed(wh, inputs, attempted)
        # 2. write the merged partitions of all tables aside and check them
        staged = stage_load(spark, wh, inputs, attempted.where(F.col("status") == "ok"), sources, started, load_id, made,
                            only_changes)
    except Exception:
        failed = with_counts(attempted, "failed")
        wh.replace_partitions("runs", journal_rows(wh, failed, sources, started,
                                                   dt.datetime.now(dt.timezone.utc), load_id))
        wh.remove_scratch(made)
        raise

    # 3. swap them in, then close the runs
    staged.mark(READY)
    staged.swap_in()
    finished = dt.datetime.now(dt.timezone.utc)
    wh.replace_partitions("runs", journal_rows(wh, attempted, sources, started, finished, load_id))
    wh.remove_scratch(made)
    return LoadResult(wh.read("runs").where(F.col("load_id") == load_id), stop, load_id)


def with_counts(drops: DataFrame, status: str) -> DataFrame:
    """Drops with one status and nothing loaded."""
    return (drops.withColumn("status", F.lit(status)).withColumn("items_ok", F.lit(0).cast("bigint"))
            .withColumn("items_failed", F.lit(0).cast("bigint")))


def loaded_sources(spark: SparkSession, wh: Warehouse, base_urls: dict[str, str] | None = None) -> DataFrame:
    """Source ids by name, after adding the loaded sources whose names are missing."""
    urls = dict(DEFAULT_BASE_URLS, **(base_urls or {}))
    sources = wh.read("sources")
    known = {row.name for row in sources.where(F.col("name").isin(list(K.SOURCE_KINDS))).select("name").collect()}
    if known != set(K.SOURCE_KINDS):
        needed = [(name, kind, urls[name]) for name, kind in K.SOURCE_KINDS.items()]
        # The few rows are fixed first, since the write replaces the table they come from.
        rows = MG.ensure_sources(spark, sources, needed).collect()
        wh.replace("sources", spark.createDataFrame(rows, SOURCES))
    return wh.read("sources").select(F.col("id").alias("source_id"), F.col("name").alias("source"))


def stage_load(spark: SparkSession, wh: Warehouse, inputs: ArchiveInputs, applied: DataFrame,
               sources: DataFrame, started: dt.datetime, load_id: str, made: list[str],
               only_changes: bool = False) -> StagedLoad:
    """Write aside and check what the touched partitions of products and snapshots will hold."""
    staged = StagedLoad(spark, wh, f"{load_id}-{uuid.uuid4().hex[:8]}")
    made.append(staged.folder)
    priced, merged = applied_contents(inputs, applied)
    # Where an entry stood in its document isn't stored.
    priced = priced.withColumns({"source_path": F.lit(None).cast("string"), "list_pos": F.lit(None).cast("bigint")})
    priced = materialise(spark, wh, priced, f"priced-{load_id}", made)
    merged = materialise(spark, wh, merged, f"merged-{load_id}", made)
    in_products, in_snaps = incoming_rows(priced, merged)
    in_products = materialise(spark, wh, in_products.join(sources, "source", "inner")
                               .drop("source"), f"products-{load_id}", made)
    touched = _touched(in_products, ["source_id"])
    if not touched:
        return staged
    stored = wh.read("products")
    of_sources = _partition_filter(touched, ["source_id"])
    old = existing(stored.where(of_sources))
    found = staged.stage("products", old and MG.merge_products(old, in_products),
                         MG.new_products(old, in_products, F.lit(started)) if old else
                         MG.new_products(stored.limit(0), in_products, F.lit(started)), highest_id(stored))
    Q.check_table(spark, "products", found, {"sources": wh.read("sources")})
    products = stored.where(~of_sources).unionByName(found.select(stored.columns))

    # Snapshots get the ids that the products have after the merge.
    in_snaps = in_snaps.join(sources, "source", "inner").withColumn(
        "period", period_of(F.col("collected_at"), F.col("source"))).drop("source")
    station_prices = priced.crossJoin(F.broadcast(sources.where(F.col("source") == K.STATION_SOURCE).select("source_id"))).withColumn(
        "period", F.col("drop_date"))
    of_stations = lambda periods: MG.station_snapshots(station_prices.where(periods), products)
    of_books = lambda periods: MG.resolve_product_ids(in_snaps.where(periods), products, strict=True).drop("external_id")
    part_cols = PARTITIONS["price_snapshots"]
    if only_changes:
        same = ["product_id", "collected_at", "price_eur", "price_pre_tax_eur"]
        stored = wh.read("price_snapshots").select(*same).alias("s")
        known = of_stations(F.lit(True)).unionByName(of_books(F.lit(True))).alias("i")
        equal = reduce(Column.__and__, [F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}")) for c in same])
        news = materialise(spark, wh, known.join(stored, equal, "left_anti"), f"news-{load_id}", made)
        of_stations, of_books = lambda periods: news.where(periods).limit(0), news.where
        touched = _touched(news, part_cols)
    else:
        touched = _touched(in_snaps.select(*part_cols).unionByName(
            station_prices.where(S.has_price()).select(*part_cols)), part_cols)
    relabelled = found.where("relabelled").select("source_id", F.lit(None).cast("date").alias("changed_day"),
                                                  F.col("id").alias("relabelled_id"))
    if touched:
        stored = wh.read("price_snapshots")
        old = stored.where(_partition_filter(touched, part_cols))
        # Only prices of periods that are stored can meet a stored one; the others needn't be joined.
        held = _touched(old, part_cols)
        meets = _partition_filter(held, part_cols)
        added, kept = MG.new_snapshots(None, of_books(~meets)), None
        if held:
            meeting = of_stations(meets).unionByName(of_books(meets))
            added = added.unionByName(MG.new_snapshots(old, meeting))
            kept = MG.merge_snapshots(old, meeting).hint("rebalance", *part_cols)
        # All are laid out by period now, so that they needn't be shuffled again when they are swapped in.
        added = MG.new_snapshots(None, of_stations(~meets)).unionByName(added.hint("rebalance", *part_cols))
        found = staged.stage("price_snapshots", kept, added, highest_id(stored))
        Q.check_table(spark, "price_snapshots", found, {"products": products})
        days = found.where("changed").select("source_id", F.col("collected_at").alias("changed_day")).distinct()
        relabelled = relabelled.unionByName(days, allowMissingColumns=True)
    staged.write_changes(relabelled.withColumn("load_id", F.lit(load_id)))
    return staged


def existing(rows: DataFrame) -> DataFrame | None:
    """The rows, or None if there are none, so that first loads needn't join with nothing."""
    return None if rows.isEmpty() else rows


def highest_id(stored: DataFrame) -> Column:
    return F.lit(stored.agg(F.max("id")).first()[0] or 0)


def journal_rows(wh: Warehouse, drops: DataFrame, sources: DataFrame,
                 started: dt.datetime, finished: dt.datetime | None, load_id: str) -> DataFrame:
    """Run rows in processing order, numbered after the highest run id of other loads."""
    prior = wh.read("runs").where(F.col("load_id") != load_id)
    top = prior.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # One row per drop file: small enough for an ordered window.
    run_order = F.row_number().over(Window.orderBy("run_key"))
    return (drops.join(sources, "source", "inner")
            .select((top + run_order).cast("bigint").alias("id"), "source_id",
                     F.lit(started).alias("started_at"),
                     F.lit(finished).cast("timestamp").alias("finished_at"),
                     "items_ok", "items_failed", "status", "drop_date", "path",
                     F.col("modified_at").alias("file_time"), F.lit(load_id).alias("load_id")))


def materialise(spark: SparkSession, wh: Warehouse, df: DataFrame, label: str,
                 made: list[str] | None = None) -> DataFrame:
    """Write an intermediate under the warehouse's scratch folder and read it back.

    This fixes the values (and cuts the lineage) of plans used by several
    later steps, so they are computed once and survive lost executors; a
    staged merge result is also checked before it replaces table partitions.
    ``made`` collects the folders written, for removal once the load succeeds.
    """
    path = wh.scratch(label)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


def journal_view(wh: Warehouse, load_id: str) -> DataFrame:
    """Journal rows of one load with source names, in processing order.

    Columns: run_order, drop_date, source, status, items_ok, items_failed,
    started_at, finished_at.
    """
    return numbered_runs(wh, wh.read("runs").where(F.col("load_id") == load_id)).drop("path")


def numbered_runs(wh: Warehouse, runs: DataFrame) -> DataFrame:
    """Successive runs with source names and paths, numbered from 1. Columns: as the journal view, and path."""
    sources = wh.read("sources").select(F.col("id").alias("source_id"),
                                        F.col("name").alias("source"))
    top = runs.select(F.min("id")).scalar()
    return (runs.join(sources, "source_id", "inner")
            .select((F.col("id") - top + 1).cast("bigint").alias("run_order"), "drop_date",
                    "source", "status", "items_ok", "items_failed", "started_at",
                    "finished_at", "path"))
