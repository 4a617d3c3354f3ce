"""Station feed operators: entries, validation, attributes, priced rows, rebrands.

Input is the flattened feed: one row per station entry of a daily document,
identified by ``(source_path, list_pos)``. Exact copies of an entry may occur.
Every operator here is a native DataFrame plan; grouping keys are station- or
entry-level, never a whole drop, so a hot brand, province or drop never lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.functions import values as V
from fuelwatch.schemas import ATTRS

ENTRY_KEY = ["source_path", "list_pos"]
# Copies of an entry have this in common too, and so have all entries of a station in one document.
STATION_KEY = ["source_path", "ideess"]


# Raw fields the loader reads from an entry.
USED_FIELDS = ["ideess", "rotulo", "provincia", "municipio", "direccion", "latitud",
               "longitud_wgs84"] + [field for _, field in K.STATION_FUELS]


# Repeated keys are noted by their hash in so many cells, which bounds what is broadcast. Only
# cells of repeated keys are sent; the more cells there are, the fewer single rows share one.
REPEAT_CELLS = 1 << 24


def repeated_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The cells of all keys that several rows have. Only a hash of each key is shuffled."""
    return (rows.select(F.xxhash64(*keys).alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .select(F.pmod("_key", F.lit(REPEAT_CELLS)).alias("_cell")).distinct())


def split_repeats(rows: DataFrame, keys: list[str], repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose key no other row has, and all others.

    Copies are rare, so whole rows needn't be shuffled to find them. Some rows with a key of
    their own are among the others, as their hash falls into the cell of a repeated key.
    ``repeated`` may give the :func:`repeated_cells` of these rows, or of more.
    """
    if repeated is None:
        repeated = repeated_cells(rows, keys)
    placed = rows.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(REPEAT_CELLS)))
    return tuple(placed.join(F.broadcast(repeated), "_cell", side).drop("_cell") for side in ("left_anti", "left_semi"))


def without_copies(rows: DataFrame) -> DataFrame:
    """One row per entry; only entries that may have copies are shuffled."""
    single, others = split_repeats(rows, ENTRY_KEY)
    return single.unionByName(others.dropDuplicates(ENTRY_KEY))


def distinct_entries(feed: DataFrame) -> DataFrame:
    """One row per entry, with the fields the loader reads."""
    return without_copies(feed.select(*ENTRY_KEY, *USED_FIELDS))


def normalize_prices(feed: DataFrame) -> DataFrame:
    """One row per distinct entry and fuel whose price field is not null.

    Columns: source_path, list_pos, category, raw, status, price_eur.
    """
    entries = distinct_entries(feed)
    fuels = F.array(*[
        F.struct(F.lit(category).alias("category"), F.col(field).alias("raw"))
        for category, field in K.STATION_FUELS
    ])
    return (entries
            .select(*ENTRY_KEY, F.inline(fuels))
            .where(F.col("raw").isNotNull())
            .select(*ENTRY_KEY, "category", "raw",
                    V.price_status(F.col("raw")).alias("status"),
                    V.parse_price(F.col("raw")).alias("price_eur")))


def normalize_coords(feed: DataFrame) -> DataFrame:
    """Coordinates of each distinct entry. Columns: source_path, list_pos, lat, lon, ok."""
    lat, lon = F.col("latitud"), F.col("longitud_wgs84")
    return (distinct_entries(feed)
            .select(*ENTRY_KEY,
                    V.parse_coord(lat).alias("lat"),
                    V.parse_coord(lon).alias("lon"),
                    (~V.coord_is_bad(lat) & ~V.coord_is_bad(lon)).alias("ok")))


def _problems() -> Column:
    """Array of (field, problem, raw) structs describing what makes an entry unusable."""
    checks = []
    for _, field in K.STATION_FUELS:
        checks.append(F.when(V.price_is_garbage(F.col(field)),
                             F.struct(F.lit(field).alias("field"),
                                      F.lit("garbage_price").alias("problem"),
                                      F.col(field).alias("raw"))))
    for field in K.REQUIRED_STATION_FIELDS:
        checks.append(F.when(F.col(field).isNull(),
                             F.struct(F.lit(field).alias("field"),
                                      F.lit("missing_field").alias("problem"),
                                      F.lit(None).cast("string").alias("raw"))))
    for field in K.COORD_FIELDS:
        checks.append(F.when(V.coord_is_bad(F.col(field)),
                             F.struct(F.lit(field).alias("field"),
                                      F.lit("bad_coordinate").alias("problem"),
                                      F.col(field).alias("raw"))))
    return F.filter(F.array(*checks), lambda item: item.isNotNull())


def entry_is_bad() -> Column:
    """True when an entry holds any problem listed by :func:`feed_quarantine`."""
    bad = F.lit(False)
    for _, field in K.STATION_FUELS:
        bad = bad | V.price_is_garbage(F.col(field))
    for field in K.REQUIRED_STATION_FIELDS:
        bad = bad | F.col(field).isNull()
    for field in K.COORD_FIELDS:
        bad = bad | V.coord_is_bad(F.col(field))
    return bad


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """One row per distinct entry and offending field.

    Columns: drop_date, source_path, list_pos, ideess, field, problem, raw.
    A drop with any row here is invalid for loading. Copies of an entry have the
    same problems, so only the few unusable entries are shuffled to drop them.
    """
    return (feed.where(entry_is_bad()).select(*ENTRY_KEY, *USED_FIELDS).dropDuplicates(ENTRY_KEY)
            .select(*ENTRY_KEY, "ideess", F.explode(_problems()).alias("p"))
            .select(K.drop_date(F.col("source_path")).alias("drop_date"),
                    *ENTRY_KEY, "ideess", "p.field", "p.problem", "p.raw"))


def invalid_station_drops(feed: DataFrame) -> DataFrame:
    """Paths of feed documents holding at least one unusable entry (one row per path).

    Copies do not matter for existence, so this aggregates without first
    removing them; partial aggregation keeps the shuffle to one row per
    path per task.
    """
    return (feed.where(entry_is_bad())
            .groupBy("source_path").agg(F.count(F.lit(1)).alias("n_bad_entries")))


def station_attrs_struct() -> Column:
    return F.struct(
        F.col("rotulo").alias("brand"),
        F.col("provincia").alias("province"),
        F.col("municipio").alias("municipality"),
        F.col("direccion").alias("address"),
        V.parse_coord(F.col("latitud")).alias("lat"),
        V.parse_coord(F.col("longitud_wgs84")).alias("lon"),
        F.lit(None).cast("string").alias("country"),
    ).cast(ATTRS)


def attrs_are_usable() -> Column:
    """True when an entry's text attributes are present and its coordinates are blank or numbers."""
    usable = F.lit(True)
    for field in ["rotulo", "provincia", "municipio", "direccion"]:
        usable = usable & F.col(field).isNotNull()
    for field in K.COORD_FIELDS:
        usable = usable & ~V.coord_is_bad(F.col(field))
    return usable


def station_attrs(feed: DataFrame) -> DataFrame:
    """Attribute struct of each usable distinct entry. Columns: source_path, list_pos, ideess, attrs."""
    return (distinct_entries(feed.where(attrs_are_usable()))
            .select(*ENTRY_KEY, "ideess", station_attrs_struct().alias("attrs")))


def latest_entry_per_station(feed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per drop document and station id, the entry at the highest list position.

    Stations that a document lists once pass as they are. For the others, a window
    partitioned by (document, station) keeps the first row by descending position. The
    shuffle is hashed on that key, so it spreads evenly: no key is larger than one
    station's entries in one document, however large a brand, province or drop is.
    Exact copies collapse too. ``repeated``: see :func:`split_repeats`.
    """
    single, others = split_repeats(feed, STATION_KEY, repeated)
    by_station = Window.partitionBy("source_path", "ideess").orderBy(F.col("list_pos").desc())
    return single.unionByName(others.withColumn("_rank", F.row_number().over(by_station))
                              .where(F.col("_rank") == 1).drop("_rank"))


def station_prices_wide(feed: DataFrame, exclude_invalid: bool = True, repeated: DataFrame | None = None) -> DataFrame:
    """One row per (drop, station): its latest entry's attributes and parsed fuel prices.

    With ``exclude_invalid`` false the caller has already kept valid drops only.
    Columns: drop_date, source_path, list_pos, ideess, rotulo, municipio, attrs,
    and one decimal price column per fuel (``price_g95``, ``price_g98``, ``price_diesel``).
    """
    feed = feed.select(*ENTRY_KEY, *USED_FIELDS)
    if exclude_invalid:
        feed = feed.join(invalid_station_drops(feed).select("source_path"), "source_path",
                         "left_anti")
    return (latest_entry_per_station(feed, repeated)
            .select(K.drop_date(F.col("source_path")).alias("drop_date"),
                    "source_path", "list_pos", "ideess", "rotulo", "municipio",
                    station_attrs_struct().alias("attrs"),
                    *[V.parse_price(F.col(field)).alias(f"price_{category}")
                      for category, field in K.STATION_FUELS]))


def has_price() -> Column:
    """True when a row of :func:`station_prices_wide` has a price of any fuel."""
    return F.coalesce(*[F.col(f"price_{category}") for category, _ in K.STATION_FUELS]).isNotNull()


def explode_fuels(wide: DataFrame) -> DataFrame:
    """Per-fuel priced rows of :func:`station_prices_wide`; fuels without a price emit nothing.

    Columns: drop_date, source_path, list_pos, ideess, category, external_id,
    title, price_eur, attrs.
    """
    fuels = F.array(*[
        F.struct(F.lit(category).alias("category"), F.col(f"price_{category}").alias("price_eur"))
        for category, _ in K.STATION_FUELS
    ])
    return (wide
            .select("drop_date", "source_path", "list_pos", "ideess", "rotulo", "municipio",
                    "attrs", F.inline(fuels))
            .where(F.col("price_eur").isNotNull())
            .select("drop_date", "source_path", "list_pos", "ideess", "category",
                    K.station_key(F.col("ideess"), F.col("category")).alias("external_id"),
                    K.station_title(F.col("rotulo"), F.col("municipio"),
                                    F.col("category")).alias("title"),
                    "price_eur", "attrs"))


def newest_labels(wide: DataFrame) -> DataFrame:
    """Distinct titles and attributes of every priced product, each with its newest drop.

    ``wide`` as :func:`station_prices_wide`. Columns: external_id, category, title, attrs, drop_date.
    """
    newest = [F.max(F.when(F.col(f"price_{category}").isNotNull(), F.col("drop_date"))).alias(category)
              for category, _ in K.STATION_FUELS]
    fuels = F.array(*[F.struct(F.lit(category).alias("category"), F.col(category).alias("drop_date"))
                      for category, _ in K.STATION_FUELS])
    return (wide.groupBy("ideess", "rotulo", "municipio", "attrs").agg(*newest)
            .select("ideess", "rotulo", "municipio", "attrs", F.inline(fuels))
            .where(F.col("drop_date").isNotNull())
            .select(K.station_key(F.col("ideess"), F.col("category")).alias("external_id"), "category",
                    K.station_title(F.col("rotulo"), F.col("municipio"), F.col("category")).alias("title"),
                    "attrs", "drop_date"))


def priced_station_rows(feed: DataFrame, exclude_invalid: bool = True) -> DataFrame:
    """Priced (drop, station, fuel) rows of valid drops, with the entry's attributes.

    With ``exclude_invalid`` false the caller has already kept valid drops only.
    Columns: drop_date, source_path, list_pos, ideess, category, external_id,
    title, price_eur, attrs.
    """
    return explode_fuels(station_prices_wide(feed, exclude_invalid))


def station_fuel_unpivot(feed: DataFrame) -> DataFrame:
    """Columns: drop_date, external_id, ideess, category, title, price_eur."""
    return priced_station_rows(feed).select(
        "drop_date", "external_id", "ideess", "category", "title", "price_eur")


def priced_pair_counts(feed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per document, the number of priced (entry, fuel) pairs over distinct entries.

    A station repeated at another list position counts again; an exact copy
    counts once. ``repeated``: see :func:`split_repeats`. Columns: source_path, items_ok.
    """
    priced = sum((F.col(field).isNotNull() & V.parse_price(F.col(field)).isNotNull()).cast("int")
                 for _, field in K.STATION_FUELS)
    # Copies of an entry are identical, so max over (document, position) counts them once.
    single, others = split_repeats(feed, STATION_KEY, repeated)
    per_entry = single.select("source_path", priced.alias("n")).unionByName(
        others.groupBy(*ENTRY_KEY).agg(F.max(priced).alias("n")).drop("list_pos"))
    return per_entry.groupBy("source_path").agg(F.sum("n").cast("bigint").alias("items_ok"))


def station_rebrands(feed: DataFrame) -> DataFrame:
    """Stations whose brand changed between consecutive drops they appear in.

    The window is partitioned by station id, so its size is bounded by the
    number of drops one station appears in.
    Columns: ideess, drop_date, previous_date, previous_brand, brand.
    """
    stations = feed.select("source_path", "list_pos", "ideess", "rotulo").where(
        F.col("ideess").isNotNull())
    latest = (latest_entry_per_station(stations)
              .select("ideess", K.drop_date(F.col("source_path")).alias("drop_date"),
                      F.col("rotulo").alias("brand")))
    by_station = Window.partitionBy("ideess").orderBy("drop_date")
    return (latest
            .select("ideess", "drop_date", "brand",
                    F.lag("drop_date").over(by_station).alias("previous_date"),
                    F.lag("brand").over(by_station).alias("previous_brand"))
            .where(F.col("previous_date").isNotNull()
                   & ~F.col("brand").eqNullSafe(F.col("previous_brand")))
            .select("ideess", "drop_date", "previous_date", "previous_brand", "brand"))
