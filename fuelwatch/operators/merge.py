"""Keyed merges (upserts) of incoming rows into stored tables, as DataFrame plans.

A merge is a full outer join on the natural key. The incoming side wins a
key when it is present and comes from the same or a newer drop than the
stored row; the decision is made on row presence, never by coalescing
values, so an incoming null (a missing pre-tax price, a blank coordinate)
does overwrite a stored value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.operators.stations import has_price
from fuelwatch.schemas import ATTRS

_EPOCH = "0001-01-01"

# A task gets the prices of up to so many products for a week, and writes a file for each day.
PRODUCTS_OF_TASK = 500_000


def _incoming_wins() -> Column:
    """Incoming row present, and not older than the stored one."""
    return F.col("i._in").isNotNull() & (
        F.col("s._st").isNull()
        | (F.coalesce(F.col("i.drop_date"), F.lit(_EPOCH).cast("date"))
           >= F.coalesce(F.col("s.drop_date"), F.lit(_EPOCH).cast("date"))))


def ensure_sources(spark: SparkSession, sources: DataFrame,
                   required: list[tuple[str, str, str]]) -> DataFrame:
    """Sources afterwards: existing rows unchanged, missing names added with new ids.

    ``required`` is a list of (name, kind, base_url). New ids follow the
    current maximum, in the order given. Columns: id, name, kind, base_url.
    """
    wanted = spark.createDataFrame(
        [(pos, name, kind, url) for pos, (name, kind, url) in enumerate(required)],
        "pos int, name string, kind string, base_url string")
    missing = wanted.join(sources.select("name"), "name", "left_anti")
    top = sources.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # Rank among the missing rows only: at most len(required) of them.
    rank = F.expr("row_number() over (order by pos)")
    added = missing.select((top + rank).cast("bigint").alias("id"), "name", "kind", "base_url")
    return sources.select("id", "name", "kind", "base_url").unionByName(added)


def merge_products(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored products after a merge on (source_id, external_id).

    ``incoming``: source_id, external_id, title, category, attrs, drop_date.
    A match keeps id, category, url and first_seen_at and takes title and
    the whole attrs struct. ``relabelled`` tells whether a mart shows the product
    under another name afterwards.
    """
    joined = (stored.withColumn("_st", F.lit(True)).alias("s")
              .join(incoming.withColumn("_in", F.lit(True)).alias("i"), ["source_id", "external_id"], "left"))
    take = _incoming_wins()
    attrs = F.when(take, F.col("i.attrs").cast(ATTRS)).otherwise(F.col("s.attrs"))
    same = F.lit(True)
    for label in ("brand", "province", "country"):
        same = same & attrs[label].eqNullSafe(F.col(f"s.attrs.{label}"))
    return joined.select(
        "s.id", "source_id", "external_id",
        F.when(take, F.col("i.title")).otherwise(F.col("s.title")).alias("title"),
        "s.category", "s.url", attrs.alias("attrs"), "s.first_seen_at",
        F.when(take, F.col("i.drop_date")).otherwise(F.col("s.drop_date")).alias("drop_date"),
        (~same).alias("relabelled"))


def new_products(stored: DataFrame, incoming: DataFrame, load_time: Column) -> DataFrame:
    """Incoming products whose key isn't stored, without an id."""
    return incoming.join(stored, ["source_id", "external_id"], "left_anti").select(
        "source_id", "external_id", "title", "category", F.lit(None).cast("string").alias("url"),
        F.col("attrs").cast(ATTRS).alias("attrs"), load_time.alias("first_seen_at"), "drop_date",
        F.lit(False).alias("relabelled"))


def merge_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored snapshots after a merge on (product_id, collected_at).

    ``incoming``: product_id, collected_at, price_eur, price_pre_tax_eur,
    drop_date, source_id, period. A match takes both prices (a null pre-tax
    price included) and keeps id and is_available; ``changed`` tells whether one differs.
    Stored rows without a match stay.
    """
    prices = ["price_eur", "price_pre_tax_eur"]
    joined = (stored.withColumn("_st", F.lit(True)).alias("s")
              .join(incoming.select("product_id", "collected_at", *prices, "drop_date").withColumn("_in", F.lit(True)).alias("i"),
                    ["product_id", "collected_at"], "left"))
    take = _incoming_wins()
    new = {name: F.when(take, F.col(f"i.{name}")).otherwise(F.col(f"s.{name}")) for name in (*prices, "drop_date")}
    same = new["price_eur"].eqNullSafe(F.col("s.price_eur")) & new["price_pre_tax_eur"].eqNullSafe(F.col("s.price_pre_tax_eur"))
    return joined.select(
        "s.id", "product_id", "collected_at", *(new[name].alias(name) for name in prices), "s.is_available",
        new["drop_date"].alias("drop_date"), "s.source_id", "s.period", (~same).alias("changed"))


def new_snapshots(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Incoming snapshots whose key isn't stored, without an id; all of them if nothing is stored."""
    if stored is not None:
        incoming = incoming.join(stored, ["product_id", "collected_at"], "left_anti")
    return incoming.select(
        "product_id", "collected_at", "price_eur", "price_pre_tax_eur", F.lit(True).alias("is_available"),
        "drop_date", "source_id", "period", F.lit(True).alias("changed"))


def resolve_product_ids(incoming: DataFrame, products: DataFrame, strict: bool = False
                        ) -> DataFrame:
    """Attach ``product_id`` by (source_id, external_id); null for an unknown key.

    With ``strict``, an unknown key fails the job when the rows are computed.
    """
    ids = products.select("source_id", "external_id", F.col("id").alias("product_id"))
    joined = incoming.join(ids, ["source_id", "external_id"], "left")
    if strict:
        joined = joined.withColumn("product_id", _known_id(F.col("external_id")))
    return joined


def station_snapshots(wide: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshots of the priced fuels of stations with their product ids, laid out by week.

    ``wide``: source_id, ideess, drop_date and a price column per fuel. Each week's prices meet
    the ids of all stations in the same tasks. So prices are shuffled once, a row for all fuels
    of a station, and a day's prices lie in few tasks, ready to be written by day. An unknown
    product fails the job when the rows are computed.
    """
    fuels = [category for category, _ in K.STATION_FUELS]
    place = ["week", "part", "ideess"]
    part = F.pmod(F.xxhash64("ideess"), F.lit(products.count() // PRODUCTS_OF_TASK + 1))
    prices = (wide.where(has_price())
              .select(F.trunc("drop_date", "week").alias("week"), "source_id", "ideess", "drop_date",
                      *[f"price_{fuel}" for fuel in fuels]))
    owner = F.regexp_extract("external_id", f"(?s)^(.*):(?:{'|'.join(fuels)})$", 1)
    ids = (products.join(F.broadcast(wide.select("source_id").distinct()), "source_id", "left_semi")
           .groupBy(owner.alias("ideess"))
           .agg(*[F.max(F.when(F.col("external_id") == K.station_key(owner, F.lit(fuel)), F.col("id"))).alias(f"id_{fuel}")
                  for fuel in fuels])
           .crossJoin(F.broadcast(prices.select("week").distinct())))
    together = prices.unionByName(ids, allowMissingColumns=True).withColumn("part", part).repartition("week", "part")
    known = together.withColumns({f"id_{fuel}": F.max(f"id_{fuel}").over(Window.partitionBy(*place)) for fuel in fuels})
    priced = F.array(*[F.struct(F.col(f"id_{fuel}").alias("product_id"), F.col(f"price_{fuel}").alias("price_eur"),
                                F.lit(fuel).alias("fuel")) for fuel in fuels])
    return (known.where(F.col("drop_date").isNotNull())
            .select("source_id", "ideess", "drop_date", F.inline(priced)).where(F.col("price_eur").isNotNull())
            .select(_known_id(K.station_key(F.col("ideess"), F.col("fuel"))).alias("product_id"),
                    F.col("drop_date").alias("collected_at"), "price_eur",
                    F.lit(None).cast("decimal(10,3)").alias("price_pre_tax_eur"), "drop_date", "source_id",
                    F.col("drop_date").alias("period")))


def _known_id(key: Column) -> Column:
    """The product id of a row, which must not be null if the row has a price."""
    return F.when(F.col("product_id").isNotNull() | F.col("price_eur").isNull(), F.col("product_id")).otherwise(
        F.raise_error(F.concat(F.lit("unknown product key: "), key)).cast("bigint"))
