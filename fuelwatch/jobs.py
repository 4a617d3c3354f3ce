"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds the raw-archive listing and flattened contents
(``raw_files``, ``station_feed``, ``bulletin_cells``, ``bulletin_pages``)
and the stored warehouse (``feed_sources``, ``product_catalog``,
``price_history``, ``load_runs``), one Parquet table per name. Every job
returns a lazy DataFrame; jobs that maintain the warehouse write their
tables under the session's shared folder first and return the written result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.operators import bulletin as B
from fuelwatch.operators import markets as MK
from fuelwatch.operators import marts as M
from fuelwatch.operators import reports as R
from fuelwatch.operators import stations as S
from fuelwatch.operators import status as ST
from fuelwatch.operators import trends as TR
from fuelwatch.operators.marts import Marts
from fuelwatch.operators import merge as MG
from fuelwatch.operators import quality as Q
from fuelwatch.plans import weekly_changes
from fuelwatch.plans.archive_load import load_files, publish_marts
from fuelwatch.plans.loads import DEFAULT_BASE_URLS, ArchiveInputs, apply_load, journal_view, numbered_runs
from fuelwatch.plans.recovery import recover_loads
from fuelwatch.plans.stored_marts import refresh_marts
from fuelwatch.operators.mart_views import create_mart_views
from fuelwatch.schemas import INPUT_TABLES
from fuelwatch.session import new_job_dir
from fuelwatch.streaming.incremental import run_until_done, start_file_load, start_incremental_load
from fuelwatch.streaming.national_avg import read_averages, start_national_avg
from fuelwatch.sources import archive, pages, workbook
from fuelwatch.sources.tables import Tables
from fuelwatch.sources.warehouse import Warehouse

# The moment the status-page health check is evaluated at, unless given.
DEFAULT_NOW = dt.datetime(2025, 4, 25, tzinfo=dt.timezone.utc)


def stored_marts(spark: SparkSession, root: str) -> Marts:
    t = Tables(spark, root)
    return Marts(t.feed_sources, t.product_catalog, t.price_history)


# ---------------------------------------------------------------- station feed

def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_prices(Tables(spark, root).station_feed)


def normalize_coords(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_coords(Tables(spark, root).station_feed)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable feed entries, written to a side table (by drop date) and read back."""
    side = new_job_dir(spark, "quarantine")
    bad = S.feed_quarantine(Tables(spark, root).station_feed)
    bad.write.mode("overwrite").partitionBy("drop_date").parquet(side)
    # A clean feed leaves no file from which to infer a schema.
    return spark.read.schema(bad.schema).parquet(side).select(
        "drop_date", "source_path", "list_pos", "ideess", "field", "problem", "raw")


def station_attrs(spark: SparkSession, root: str) -> DataFrame:
    return S.station_attrs(Tables(spark, root).station_feed)


def station_fuel_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return S.station_fuel_unpivot(Tables(spark, root).station_feed)


def station_rebrands(spark: SparkSession, root: str) -> DataFrame:
    return S.station_rebrands(Tables(spark, root).station_feed)


def raw_drop_scan(spark: SparkSession, root: str) -> DataFrame:
    return archive.raw_drop_scan(Tables(spark, root).raw_files).select(
        "drop_date", "source", "path", "modified_at", "size_bytes")


def station_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return archive.station_feed_scan(t.station_feed, t.raw_files)


# ---------------------------------------------------------------- bulletin

def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed cells of the archived bulletin workbooks."""
    files = Tables(spark, root).archive_files
    books = files.where(archive.routed_source(F.col("path")) == K.BULLETIN_SOURCE)
    return workbook.workbook_scan(books.select(F.col("path").alias("source_path"), "content"))


def bulletin_price_columns(spark: SparkSession, root: str) -> DataFrame:
    return B.bulletin_price_columns(Tables(spark, root).bulletin_cells)


def observation_date(spark: SparkSession, root: str) -> DataFrame:
    return B.observation_date(Tables(spark, root).bulletin_cells)


def per_litre_price(spark: SparkSession, root: str) -> DataFrame:
    return B.per_litre_price(Tables(spark, root).bulletin_cells)


def bulletin_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return B.bulletin_unpivot(Tables(spark, root).bulletin_cells).drop("source_path")


def tax_kind_merge(spark: SparkSession, root: str) -> DataFrame:
    return B.tax_kind_merge(Tables(spark, root).bulletin_cells).drop("source_path")


def bulletin_products(spark: SparkSession, root: str) -> DataFrame:
    return B.bulletin_products(B.tax_kind_merge(Tables(spark, root).bulletin_cells))


def bulletin_snapshot_gate(spark: SparkSession, root: str) -> DataFrame:
    gate = B.bulletin_snapshot_gate(B.tax_kind_merge(Tables(spark, root).bulletin_cells))
    return gate.drop("source_path")


def bulletin_revisions(spark: SparkSession, root: str) -> DataFrame:
    cells = Tables(spark, root).bulletin_cells
    books = cells.select(K.drop_date(F.col("source_path")).alias("drop_date"))
    return B.bulletin_revisions(B.bulletin_unpivot(cells), books)


# ---------------------------------------------------------------- marts

def price_facts(spark: SparkSession, root: str, source: str = K.STATION_SOURCE) -> DataFrame:
    return stored_marts(spark, root).facts(source)


def national_daily_avg(spark: SparkSession, root: str) -> DataFrame:
    return M.national_daily_avg(stored_marts(spark, root).station_facts)


def province_spread(spark: SparkSession, root: str) -> DataFrame:
    return M.province_spread(stored_marts(spark, root).station_facts)


def brand_spread(spark: SparkSession, root: str) -> DataFrame:
    return M.brand_spread(stored_marts(spark, root).station_facts)


def mart_price_history(spark: SparkSession, root: str) -> DataFrame:
    return stored_marts(spark, root).mart_price_history()


def mart_regional_spread(spark: SparkSession, root: str) -> DataFrame:
    return stored_marts(spark, root).mart_regional_spread()


def mart_spain_vs_eu(spark: SparkSession, root: str) -> DataFrame:
    return stored_marts(spark, root).mart_spain_vs_eu()


def tax_share(spark: SparkSession, root: str) -> DataFrame:
    return M.tax_share(stored_marts(spark, root).bulletin_facts)


def mart_views(spark: SparkSession, root: str) -> DataFrame:
    path = root.rstrip("/")
    return create_mart_views(spark, f"{path}/feed_sources.parquet", f"{path}/product_catalog.parquet",
                             f"{path}/price_history.parquet")


def attr_extract(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).product_catalog.select(
        "id", "external_id", F.col("attrs.country").alias("country"),
        F.col("attrs.province").alias("province"), F.col("attrs.brand").alias("brand"))


# ---------------------------------------------------------------- reports

def latest_pump_prices(spark: SparkSession, root: str) -> DataFrame:
    facts = R.latest_day_facts(stored_marts(spark, root).station_facts)
    return R.latest_pump_prices(M.national_daily_avg(facts))


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_period(stored_marts(spark, root).mart_spain_vs_eu(), "week")


def trailing_window(spark: SparkSession, root: str, years: int = 3) -> DataFrame:
    return R.trailing_window(stored_marts(spark, root).mart_spain_vs_eu(), "week", years)


def country_price_history(spark: SparkSession, root: str, country: str = "ES") -> DataFrame:
    return R.country_price_history(stored_marts(spark, root).mart_price_history(), country)


def country_comparison(spark: SparkSession, root: str, fuel: str = "g95") -> DataFrame:
    return R.country_comparison(stored_marts(spark, root).mart_spain_vs_eu(), fuel)


def province_extremes(spark: SparkSession, root: str, fuel: str = "g95", k: int = 5) -> DataFrame:
    # The spread mart's latest day is the latest station day; only that day is aggregated.
    facts = R.latest_day_facts(stored_marts(spark, root).station_facts)
    return R.province_extremes(M.mart_regional_spread(facts), fuel, k)


def brand_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Brand mean minus national mean per fuel and day, with the brand's station share."""
    facts = stored_marts(spark, root).station_facts
    return R.brand_price_gap(M.brand_spread(facts), M.national_daily_avg(facts))


def tax_share_ranking(spark: SparkSession, root: str, fuel: str = "g95") -> DataFrame:
    return R.tax_share_ranking(stored_marts(spark, root).mart_spain_vs_eu(), fuel)


def series_pivot(spark: SparkSession, root: str) -> DataFrame:
    national = M.national_daily_avg(stored_marts(spark, root).station_facts)
    return R.series_pivot(national, "price_date", "category", "price_eur", R.STATION_FUELS)


def series_last_value(spark: SparkSession, root: str) -> DataFrame:
    return R.series_last_value(stored_marts(spark, root).mart_spain_vs_eu())


def station_vs_bulletin_weekly(spark: SparkSession, root: str) -> DataFrame:
    return R.station_vs_bulletin_weekly(stored_marts(spark, root).mart_price_history())


def province_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.province_price_quantiles(stored_marts(spark, root).station_facts)


# ---------------------------------------------------------------- trends

def station_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return TR.station_price_changes(station_fuel_unpivot(spark, root))


def matched_price_index(spark: SparkSession, root: str) -> DataFrame:
    return TR.matched_price_index(station_fuel_unpivot(spark, root))


def station_attr_history(spark: SparkSession, root: str) -> DataFrame:
    return TR.station_attr_history(Tables(spark, root).station_feed)


def tax_gap_to_spain(spark: SparkSession, root: str) -> DataFrame:
    return TR.tax_gap_to_spain(stored_marts(spark, root).mart_spain_vs_eu())


def weekly_station_vs_bulletin_by_province(spark: SparkSession, root: str) -> DataFrame:
    marts = stored_marts(spark, root)
    return R.weekly_province_gap(marts.station_facts, marts.bulletin_facts)


def nearby_price_position(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    """Every station's latest prices against those of the stations around it."""
    marts = stored_marts(spark, root)
    places = marts.products.select(F.col("id").alias("product_id"), "attrs.lat", "attrs.lon")
    latest = R.latest_day_facts(marts.station_facts).withColumnRenamed("collected_at", "price_date")
    return TR.nearby_price_position(latest.join(places, "product_id"), radius_km)


def newest_stations(spark: SparkSession, root: str) -> DataFrame:
    """Every station with the brand and position of its newest attributes."""
    return station_attr_history(spark, root).where("valid_to is null").select("ideess", "brand", "lat", "lon")


def local_markets(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    """Local markets among the stations of the newest usable drop."""
    feed = Tables(spark, root).station_feed.where(S.attrs_are_usable())
    day = K.drop_date(F.col("source_path"))
    newest = feed.where(day == feed.select(F.max(day)).scalar()).where(F.col("ideess").isNotNull())
    stations = S.latest_entry_per_station(newest).select("ideess", S.station_attrs_struct().alias("a")).select(
        "ideess", "a.brand", "a.lat", "a.lon")
    return MK.local_markets(stations, radius_km)


def written_prices(spark: SparkSession, root: str) -> DataFrame:
    """All station prices, parsed once and written aside for plans that read them several times."""
    path = new_job_dir(spark, "prices")
    station_fuel_unpivot(spark, root).drop("title").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rival_price_response(spark: SparkSession, root: str) -> DataFrame:
    """How often rivals within 5 km follow a brand's price cuts within three days."""
    return MK.rival_price_response(written_prices(spark, root), newest_stations(spark, root))


def station_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return MK.station_price_forecast(written_prices(spark, root))


# ---------------------------------------------------------------- status page

def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ST.recent_runs(t.load_runs, t.feed_sources)


def latest_run_per_source(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ST.latest_run_per_source(ST.recent_runs(t.load_runs, t.feed_sources))


def load_health(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, root)
    return ST.load_health(ST.latest_run_per_source(ST.recent_runs(t.load_runs, t.feed_sources)),
                          now)


def coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ST.coverage_stats(spark, t.feed_sources, t.product_catalog, t.price_history)


def approx_coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ST.approx_coverage_stats(spark, t.feed_sources, t.product_catalog, t.price_history)


def status_page_summary(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW
                        ) -> DataFrame:
    t = Tables(spark, root)
    return ST.status_page_summary(spark, t.feed_sources, t.product_catalog, t.price_history,
                                  latest_pump_prices(spark, root), load_health(spark, root, now))


# ---------------------------------------------------------------- loads and merges

# Drops the single-drop jobs load unless told otherwise.
DEFAULT_STATION_DROP = dt.date(2025, 6, 2)
DEFAULT_BULLETIN_DROP = dt.date(2026, 4, 13)

SNAPSHOT_COLUMNS = ["source", "external_id", "collected_at", "price_eur", "price_pre_tax_eur"]
JOURNAL_COLUMNS = ["drop_date", "source", "status", "items_ok", "items_failed"]


def archive_inputs(spark: SparkSession, root: str) -> ArchiveInputs:
    t = Tables(spark, root)
    return ArchiveInputs(t.raw_files, t.station_feed, t.bulletin_cells)


def new_warehouse(spark: SparkSession, root: str, with_stored: bool) -> Warehouse:
    """A warehouse in a fresh folder under the shared folder, empty or holding the stored tables."""
    wh = Warehouse(spark, new_job_dir(spark, "warehouse"))
    if with_stored:
        t = Tables(spark, root)
        wh.import_stored(t.feed_sources, t.product_catalog, t.price_history, t.load_runs)
    return wh


def _one_drop(spark: SparkSession, root: str, drop_date: dt.date, source: str) -> DataFrame:
    listing = Tables(spark, root).raw_files
    return archive.raw_drop_scan(listing).where(
        (F.col("drop_date") == F.lit(drop_date)) & (F.col("source") == source))


def replay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild snapshots from the whole archive into empty tables."""
    wh = new_warehouse(spark, root, with_stored=False)
    apply_load(spark, wh, archive_inputs(spark, root))
    return wh.snapshot_keys().select(*SNAPSHOT_COLUMNS)


def replay_products(spark: SparkSession, root: str) -> DataFrame:
    """The product table a full archive replay leaves."""
    wh = new_warehouse(spark, root, with_stored=False)
    apply_load(spark, wh, archive_inputs(spark, root))
    return wh.product_keys().drop("first_seen_at")


def run_journal(spark: SparkSession, root: str) -> DataFrame:
    """Journal rows of a full archive replay, in processing order."""
    wh = new_warehouse(spark, root, with_stored=False)
    result = apply_load(spark, wh, archive_inputs(spark, root))
    return journal_view(wh, result.load_id)


def merge_archive_into_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Apply every archive drop onto the stored tables."""
    wh = new_warehouse(spark, root, with_stored=True)
    apply_load(spark, wh, archive_inputs(spark, root))
    return wh.snapshot_keys().select(*SNAPSHOT_COLUMNS)


def assign_warehouse_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every product's id before and after the archive is applied onto the stored tables."""
    wh = new_warehouse(spark, root, with_stored=True)
    apply_load(spark, wh, archive_inputs(spark, root))
    before = Tables(spark, root).product_catalog.select("source_id", "external_id", F.col("id").alias("stored_id"))
    names = wh.read("sources").select(F.col("id").alias("source_id"), F.col("name").alias("source"))
    return (wh.read("products").join(names, "source_id").join(before, ["source_id", "external_id"], "left")
            .select("source", "external_id", "stored_id", F.col("id").alias("product_id")))


def price_facts_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every station price after the archive is applied, under the station's attributes of its day."""
    wh = new_warehouse(spark, root, with_stored=True)
    apply_load(spark, wh, archive_inputs(spark, root))
    sources, products, snapshots, _ = wh.stored_view()
    t = Tables(spark, root)
    stations = t.feed_sources.where(F.col("name") == K.STATION_SOURCE).select(F.col("id").alias("source_id"))
    return TR.price_facts_as_of(Marts(sources, products, snapshots).station_facts, station_attr_history(spark, root),
                                t.product_catalog.join(stations, "source_id", "left_semi"))


def refresh_stored_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the marts, apply the archive, and bring the stored marts up to date; the regional spread afterwards."""
    wh = new_warehouse(spark, root, with_stored=True)
    refresh_marts(spark, wh)
    apply_load(spark, wh, archive_inputs(spark, root))
    refresh_marts(spark, wh)
    return wh.read("mart_regional_spread").select(
        "dimension", "name", "category", "price_date", "avg_price_eur", "min_price_eur", "max_price_eur", "n_stations")


def coverage_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Station coverage of every month, every year and all time after the archive is applied."""
    wh = new_warehouse(spark, root, with_stored=True)
    apply_load(spark, wh, archive_inputs(spark, root))
    refresh_marts(spark, wh)
    return ST.coverage_by_period(wh.read("coverage_days"))


def load_changed_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Load all workbooks onto the stored tables; the weeks that each added or revised."""
    wh = new_warehouse(spark, root, with_stored=True)
    return weekly_changes.load_changed_weeks(spark, wh, archive_inputs(spark, root))


def warehouse_drift(spark: SparkSession, root: str) -> DataFrame:
    """The stored price history against a replay of the archive, by source and day."""
    t = Tables(spark, root)
    products = t.product_catalog.select(F.col("id").alias("product_id"), "external_id", "source_id")
    names = t.feed_sources.select(F.col("id").alias("source_id"), F.col("name").alias("source"))
    stored = t.price_history.join(products, "product_id").join(names, "source_id")
    return Q.warehouse_drift(stored, replay_archive(spark, root))


def load_archive_files(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the archived files into the warehouse at ``location`` and publish its marts.

    A later call with the same location builds on it. Without one, the
    warehouse is a new folder under the shared folder.
    """
    wh = Warehouse(spark, location or new_job_dir(spark, "warehouse"))
    load_files(spark, wh, Tables(spark, root).archive_files)
    publish_marts(spark, wh)
    return wh.snapshot_keys().select(*SNAPSHOT_COLUMNS)


def load_station_feed(spark: SparkSession, root: str,
                      drop_date: dt.date = DEFAULT_STATION_DROP) -> DataFrame:
    """Load one station drop onto the stored tables; the journal row it appends."""
    wh = new_warehouse(spark, root, with_stored=True)
    result = apply_load(spark, wh, archive_inputs(spark, root),
                        drops=_one_drop(spark, root, drop_date, K.STATION_SOURCE))
    return journal_view(wh, result.load_id).select(*JOURNAL_COLUMNS)


def load_bulletin(spark: SparkSession, root: str,
                  drop_date: dt.date = DEFAULT_BULLETIN_DROP) -> DataFrame:
    """Load one bulletin workbook onto the stored tables; the journal row it appends."""
    wh = new_warehouse(spark, root, with_stored=True)
    result = apply_load(spark, wh, archive_inputs(spark, root),
                        drops=_one_drop(spark, root, drop_date, K.BULLETIN_SOURCE))
    return journal_view(wh, result.load_id).select(*JOURNAL_COLUMNS)


def upsert_products(spark: SparkSession, root: str,
                    drop_date: dt.date = DEFAULT_STATION_DROP) -> DataFrame:
    """The catalog after merging one station drop's products."""
    wh = new_warehouse(spark, root, with_stored=True)
    apply_load(spark, wh, archive_inputs(spark, root),
               drops=_one_drop(spark, root, drop_date, K.STATION_SOURCE))
    return wh.product_keys()


def upsert_snapshots(spark: SparkSession, root: str,
                     drop_date: dt.date = DEFAULT_STATION_DROP) -> DataFrame:
    """Price history after merging one station drop's prices."""
    wh = new_warehouse(spark, root, with_stored=True)
    apply_load(spark, wh, archive_inputs(spark, root),
               drops=_one_drop(spark, root, drop_date, K.STATION_SOURCE))
    return wh.snapshot_keys().select(*SNAPSHOT_COLUMNS, "is_available")


def resolve_product_ids(spark: SparkSession, root: str,
                        drop_date: dt.date = DEFAULT_STATION_DROP) -> DataFrame:
    """Stored product id of each incoming priced station row of one drop (null if unknown)."""
    t = Tables(spark, root)
    # The scan skips row groups of other days.
    feed = t.station_feed.where(F.col("source_path").startswith(f"raw/{drop_date}/"))
    incoming = S.station_fuel_unpivot(feed)
    station_ids = t.feed_sources.where(F.col("name") == K.STATION_SOURCE).select(
        F.col("id").alias("source_id"))
    products = t.product_catalog.join(station_ids, "source_id", "left_semi")
    return (incoming
            .join(products.select("external_id", F.col("id").alias("product_id")),
                  "external_id", "left")
            .select("drop_date", "external_id", "price_eur", "product_id"))


def ensure_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sources table after adding any missing feed source."""
    needed = [(name, K.SOURCE_KINDS[name], DEFAULT_BASE_URLS[name]) for name in K.SOURCE_KINDS]
    return MG.ensure_sources(spark, Tables(spark, root).feed_sources, needed).select(
        "name", "id", "kind", "base_url")


def warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored tables into a warehouse, read them back and count their rows.

    A table that was never stored is reported as not present, without rows.
    """
    stored = {"sources": "feed_sources", "products": "product_catalog",
              "price_snapshots": "price_history", "runs": "load_runs"}
    given, tables = Warehouse(spark, root), Tables(spark, root)
    found = {name: given.exists(f"{table}.parquet") for name, table in stored.items()}
    wh = new_warehouse(spark, root, with_stored=False)
    wh.import_stored(*(getattr(tables, table) if found[name]
                       else spark.createDataFrame([], INPUT_TABLES[table])
                       for name, table in stored.items()))
    frames = []
    for name, present in found.items():
        frames.append(wh.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(present).alias("present")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def daily_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load new drops, bring the stored marts up to date, and summarise for the status page.

    With the location of a lasting warehouse, only drops that it hasn't loaded, or
    that changed since, are read, and only the days that they change are written.
    Without one, the whole archive is applied onto the stored tables, and the marts are views only.
    """
    inputs = archive_inputs(spark, root)
    if location:
        wh = Warehouse(spark, location)
        recover_loads(spark, wh, inputs)
        due = ST.rewritten_drop_audit(archive.raw_drop_scan(inputs.listing), wh.read("runs"), wh.read("sources"))
        if not due.isEmpty():
            apply_load(spark, wh, inputs, drops=due)
    else:
        wh = new_warehouse(spark, root, with_stored=True)
        apply_load(spark, wh, inputs)
    publish_marts(spark, wh, lasting=bool(location))
    sources, products, snapshots, runs = wh.stored_view()
    if location:
        refresh_marts(spark, wh)
        national = wh.read("mart_price_history").where(F.col("series") == "es_stations")
    else:
        facts = Marts(sources, products, wh.read("price_snapshots")).station_facts
        national = M.national_daily_avg(R.latest_day_facts(facts))
    health = ST.load_health(ST.latest_run_per_source(ST.recent_runs(runs, sources)), dt.datetime.now(dt.timezone.utc))
    return ST.status_page_summary(spark, sources, products, snapshots, R.latest_pump_prices(national), health).select(
        "stations", "points", "days", "latest_date", "healthy", "status")


# ---------------------------------------------------------------- quality and audit

def constraint_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the warehouse rules in the stored tables, per table and rule."""
    t = Tables(spark, root)
    return Q.constraint_checks(spark, t.feed_sources, t.product_catalog, t.price_history,
                               t.load_runs)


def product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored product keys split into owner and fuel, with their title check."""
    t = Tables(spark, root)
    return Q.product_keys(t.product_catalog, t.feed_sources)


def rewritten_drop_audit(spark: SparkSession, root: str) -> DataFrame:
    """Archive drops that need a replay: never loaded, or rewritten after loading."""
    t = Tables(spark, root)
    return ST.rewritten_drop_audit(archive.raw_drop_scan(t.raw_files), t.load_runs,
                                   t.feed_sources)


# ---------------------------------------------------------------- streaming

def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream over one table of the folder: each new file is an arrival."""
    return (spark.readStream.schema(INPUT_TABLES[name])
            .option("pathGlobFilter", f"{name}.parquet")
            .parquet(root))


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load archive arrivals as a restartable stream onto the stored tables."""
    t = Tables(spark, root)
    wh = new_warehouse(spark, root, with_stored=True)
    checkpoint = new_job_dir(spark, "incremental-checkpoint")
    query = start_incremental_load(spark, table_stream(spark, root, "raw_files"),
                                   t.station_feed, t.bulletin_cells, wh, checkpoint)
    run_until_done(query)
    return wh.snapshot_keys().select(*SNAPSHOT_COLUMNS)


def archive_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Load the archived files as they arrive into an empty warehouse; the journal of the files."""
    wh = new_warehouse(spark, root, with_stored=False)
    run_until_done(start_file_load(spark, table_stream(spark, root, "archive_files"), wh,
                                   new_job_dir(spark, "files-checkpoint")))
    return numbered_runs(wh, wh.read("runs")).select(
        F.col("run_order").alias("load_order"), "path", "drop_date", "source", "status", "items_ok", "items_failed")


def streaming_national_avg(spark: SparkSession, root: str) -> DataFrame:
    """National daily averages maintained from the feed read as a stream."""
    state = new_job_dir(spark, "national-avg-state")
    checkpoint = new_job_dir(spark, "national-avg-checkpoint")
    query = start_national_avg(spark, table_stream(spark, root, "station_feed"), state,
                               checkpoint)
    query.awaitTermination()
    return read_averages(spark, state)


def history_link_extract(spark: SparkSession, root: str) -> DataFrame:
    """The history workbook URL of every fetched bulletin page (null when absent)."""
    return pages.history_link_extract(Tables(spark, root).bulletin_pages)
