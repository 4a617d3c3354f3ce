"""Load journal views and warehouse coverage for the status page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K

RECENT_RUNS = 8
STALE_AFTER_DAYS = 3


def recent_runs(runs: DataFrame, sources: DataFrame, n: int = RECENT_RUNS) -> DataFrame:
    """The n runs with the highest id that have a known source (a top-n sort).

    Columns: id, started_at, name, status, items_ok, items_failed.
    """
    named = runs.join(sources.select(F.col("id").alias("source_id"), "name"), "source_id", "inner")
    return (named.orderBy(F.col("id").desc()).limit(n)
            .select("id", "started_at", "name", "status", "items_ok", "items_failed"))


def latest_run_per_source(recent: DataFrame) -> DataFrame:
    """Highest-id run per source name among the recent runs. Columns: name, id, started_at, status."""
    return (recent.groupBy("name")
            .agg(F.max_by(F.struct("id", "started_at", "status"), "id").alias("r"))
            .select("name", "r.id", "r.started_at", "r.status"))


def _timestamp(now: dt.datetime | Column) -> Column:
    if isinstance(now, Column):
        return now
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now)


def load_health(latest: DataFrame, now: dt.datetime | Column,
                stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """One row: healthy when every source's latest recent run is ok and fresh.

    A run exactly ``stale_after_days`` old is stale; no runs at all is stale.
    Columns: healthy, status.
    """
    fresh = F.col("started_at") > _timestamp(now) - F.make_dt_interval(F.lit(stale_after_days))
    good = (F.col("status") == "ok") & fresh
    healthy = (F.count(F.lit(1)) > 0) & F.coalesce(F.bool_and(good), F.lit(False))
    return (latest.agg(healthy.alias("healthy"))
            .select("healthy",
                    F.when(F.col("healthy"), F.lit("OPERATIONAL")).otherwise(F.lit("STALE"))
                    .alias("status")))


def coverage_columns(sources: DataFrame, products: DataFrame, snapshots: DataFrame,
                     approximate: bool = False) -> dict[str, Column]:
    """Scalar subqueries for stations tracked, price points and days collected.

    The approximate form uses mergeable HLL sketches: exact for small counts,
    about 1.6% standard error beyond, in one pass with fixed memory.
    """
    station_ids = sources.where(F.col("name") == K.STATION_SOURCE).select(
        F.col("id").alias("source_id"))
    station_products = products.join(station_ids, "source_id", "left_semi")
    owners = station_products.select(K.key_owner(F.col("external_id")).alias("owner"))
    days = (snapshots.select("product_id", "collected_at")
            .join(station_products.select(F.col("id").alias("product_id")), "product_id",
                  "left_semi"))
    if approximate:
        stations = owners.select(
            F.hll_sketch_estimate(F.hll_sketch_agg("owner", 12)).cast("double")).scalar()
        n_days = days.select(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_date("collected_at"), 12))
            .cast("double")).scalar()
    else:
        stations = owners.select(F.count_distinct("owner")).scalar()
        n_days = days.select(F.count_distinct("collected_at")).scalar()
    points = snapshots.select(F.count(F.lit(1))).scalar()
    return {"stations": stations, "points": points, "days": n_days}


def coverage_stats(spark: SparkSession, sources: DataFrame, products: DataFrame,
                   snapshots: DataFrame) -> DataFrame:
    """One row: stations, points, days."""
    cols = coverage_columns(sources, products, snapshots)
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


def approx_coverage_stats(spark: SparkSession, sources: DataFrame, products: DataFrame,
                          snapshots: DataFrame) -> DataFrame:
    """One row: stations_est, points (exact), days_est."""
    cols = coverage_columns(sources, products, snapshots, approximate=True)
    return spark.range(1).select(cols["stations"].alias("stations_est"),
                                 cols["points"].alias("points"),
                                 cols["days"].alias("days_est"))


def status_page_summary(spark: SparkSession, sources: DataFrame, products: DataFrame,
                        snapshots: DataFrame, latest_prices: DataFrame, health: DataFrame
                        ) -> DataFrame:
    """Coverage, latest station day and load health in one row.

    Columns: stations, points, days, latest_date, n_latest, healthy, status.
    """
    cov = coverage_columns(sources, products, snapshots)
    return spark.range(1).select(
        cov["stations"].alias("stations"), cov["points"].alias("points"),
        cov["days"].alias("days"),
        latest_prices.select(F.max("price_date")).scalar().alias("latest_date"),
        latest_prices.select(F.count(F.lit(1))).scalar().alias("n_latest"),
        health.select("healthy").scalar().alias("healthy"),
        health.select("status").scalar().alias("status"))


def rewritten_drop_audit(drops: DataFrame, runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Drops never loaded successfully, or modified after their last successful load.

    ``drops`` is the archive listing routed by :func:`raw_drop_scan`.
    Columns: drop_date, source, path, modified_at, last_ok_start, reason.
    """
    last_ok = (runs.where(F.col("status") == "ok")
               .join(sources.select(F.col("id").alias("source_id"),
                                    F.col("name").alias("source")), "source_id", "inner")
               .groupBy("drop_date", "source")
               .agg(F.max("started_at").alias("last_ok_start")))
    return (drops.join(last_ok, ["drop_date", "source"], "left")
            .where(F.col("last_ok_start").isNull()
                   | (F.col("modified_at") > F.col("last_ok_start")))
            .select("drop_date", "source", "path", "modified_at", "last_ok_start",
                    F.when(F.col("last_ok_start").isNull(), F.lit("never_loaded"))
                    .otherwise(F.lit("changed_after_load")).alias("reason")))


# 2^14 registers: a standard error of 0.8 %, and exact counts of up to a few hundred stations.
SKETCH_BITS = 14


def coverage_days(station_facts: DataFrame) -> DataFrame:
    """One summary per day: its prices, and a mergeable sketch of the stations priced. Columns: day, points, stations."""
    return station_facts.groupBy(F.col("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("points"), F.hll_sketch_agg(K.key_owner(F.col("external_id")), SKETCH_BITS).alias("stations"))


def coverage_by_period(days: DataFrame) -> DataFrame:
    """Coverage of every month and year and of all time, from :func:`coverage_days` alone.

    Columns: period, period_start, stations_est, points, days.
    """
    starts = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
        ("month", F.trunc("day", "month")), ("year", F.trunc("day", "year")), ("all", F.lit(None).cast("date")))])
    return (days.select("*", F.inline(starts)).groupBy("period", "start")
            .agg(F.coalesce("start", F.min("day")).alias("period_start"),
                 F.hll_sketch_estimate(F.hll_union_agg("stations")).cast("double").alias("stations_est"),
                 F.sum("points").alias("points"), F.count(F.lit(1)).alias("days"))
            .drop("start"))
