"""Stations as competitors: local markets, answers to rivals' price cuts, and price forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelwatch.operators.components import connected_components
from fuelwatch.operators.trends import cell_of, distance_km, station_price_changes

# Priced days from which a station's distance to the market is taken.
MEMORY_DAYS = 30


def near_pairs(points: DataFrame, radius_km: float, match: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of different points at most the radius apart, in both directions.

    ``points``: id, lat, lon, and others; those without a valid position have no pairs. Only
    points in touching cubes are compared, and only if they agree in the columns ``match``.
    Columns: id, other_id, the columns of ``match``, and the others of both points, such as brand and other_brand.
    """
    others = [c for c in points.columns if c not in ("id", "lat", "lon", *match)]
    placed = points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
        "id", "lat", "lon", *match, *others, *cell_of(radius_km))
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    around = placed
    for axis in ("x", "y", "z"):
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    facing = placed.select(*(F.col(c).alias(f"other_{c}") for c in ("id", "lat", "lon", *others)), *match, "x", "y", "z")
    return (around.join(facing, [*match, "x", "y", "z"])
            .where((F.col("id") != F.col("other_id")) & (distance_km() <= radius_km))
            .select("id", "other_id", *match, *others, *(f"other_{c}" for c in others)))


def local_markets(stations: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Markets of stations that reach each other over neighbours, and how single brands dominate them.

    ``stations``: ideess, brand, lat, lon, one row per station. Stations at one place are
    one point of the search, however many there are.
    Columns: ideess, market_id (the least ideess of the market), n_stations, n_brands, concentration.
    """
    # A station without a position is a place of its own.
    place = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    own = F.when(place.isNull() | ~F.col("lat").between(-90, 90) | ~F.col("lon").between(-180, 180), F.col("ideess"))
    stations = stations.select("ideess", "brand", "lat", "lon", own.alias("alone"))
    places = stations.groupBy("lat", "lon", "alone").agg(F.min("ideess").alias("id"))
    roots = connected_components(near_pairs(places.drop("alone"), radius_km))
    markets = places.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("market_id", F.coalesce("root", "id"))
    same = reduce_and(F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("lat", "lon", "alone"))
    members = stations.alias("s").join(markets.alias("m"), same).select("s.ideess", "s.brand", "m.market_id")
    by_brand = members.groupBy("market_id", "brand").agg(F.count(F.lit(1)).alias("n"))
    shares = by_brand.groupBy("market_id").agg(F.sum("n").alias("n_stations"), F.count(F.lit(1)).alias("n_brands"),
                                               F.sum(F.col("n") * F.col("n")).alias("squares"))
    return members.join(shares, "market_id").select(
        "ideess", "market_id", "n_stations", "n_brands",
        (F.col("squares") / (F.col("n_stations") * F.col("n_stations"))).alias("concentration"))


def reduce_and(conditions) -> Column:
    result = F.lit(True)
    for condition in conditions:
        result = result & condition
    return result


def rival_price_response(prices: DataFrame, stations: DataFrame, radius_km: float = 5.0, days: int = 3) -> DataFrame:
    """How often nearby rivals cut a price within days after a station did, by pair of brands and fuel.

    ``prices`` as :func:`stations.station_fuel_unpivot`; ``stations``: ideess, brand, lat,
    lon. A rival of another brand counts if it has a price of the fuel on the day of the cut.
    Columns: category, brand, rival_brand, n_pairs, n_followed, follow_share.
    """
    cuts = station_price_changes(prices).where("change < 0").select("ideess", "category", "price_date")
    calendars = price_calendars(prices, cuts, days)
    # Two stations are compared once a fuel, however many cuts they made.
    pairs = near_pairs(calendars.join(stations, "ideess").withColumnRenamed("ideess", "id"), radius_km, match=("category",))
    return (pairs.where(~F.col("brand").eqNullSafe(F.col("other_brand")))
            .groupBy("category", "brand", F.col("other_brand").alias("rival_brand"))
            .agg(F.sum(common_days("cut", "other_priced")).alias("n_pairs"), F.sum(common_days("cut", "other_answered")).alias("n_followed"))
            .where("n_pairs > 0")
            .withColumn("follow_share", F.col("n_followed") / F.col("n_pairs")))


def price_calendars(prices: DataFrame, cuts: DataFrame, days: int) -> DataFrame:
    """Each station's days with a price, with a cut, and with a price that a cut follows within ``days``.

    A calendar has a bit for each day since the first priced one, in 64-bit numbers.
    Columns: ideess, category, priced, cut, answered.
    """
    number = F.unix_date("day")
    span = prices.select(F.unix_date(F.min("drop_date")).alias("first"), F.unix_date(F.max("drop_date")).alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    kinds = ("priced", "cut", "before_cut")
    marked = prices.select("ideess", "category", F.col("drop_date").alias("day"), F.lit("priced").alias("kind"))
    marked = marked.unionByName(cuts.select("ideess", "category", F.inline(F.concat(
        F.array(F.struct(F.col("price_date").alias("day"), F.lit("cut").alias("kind"))),
        *(F.array(F.struct(F.date_sub("price_date", ago).alias("day"), F.lit("before_cut").alias("kind"))) for ago in range(1, days + 1))))))
    place = number - first
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    parts = (marked.where(number >= first)
             .select("ideess", "category", "kind", F.floor(place / 64).cast("int").alias("part"), bit.alias("bit"))
             .groupBy("ideess", "category", "part")
             .agg(*(F.coalesce(F.bit_or(F.when(F.col("kind") == kind, F.col("bit"))), F.lit(0)).alias(kind) for kind in kinds)))
    bits = parts.groupBy("ideess", "category").agg(F.map_from_entries(F.collect_list(F.struct(
        "part", F.struct("priced", "cut", F.col("priced").bitwiseAND(F.col("before_cut")).alias("answered"))))).alias("parts"))
    bits = bits.withColumn("every", F.sequence(F.lit(0), F.floor((last - first) / 64).cast("int")))

    def calendar(kind: str) -> Column:
        return F.transform("every", lambda part: F.coalesce(F.try_element_at("parts", part)[kind], F.lit(0))).alias(kind)

    return bits.select("ideess", "category", *map(calendar, ("priced", "cut", "answered")))


def common_days(a: str, b: str) -> Column:
    """How many days two calendars share."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseAND(y)).cast("bigint")),
                       F.lit(0).cast("bigint"), lambda total, n: total + n)


def station_price_forecast(prices: DataFrame, days: int = 28, memory: int = MEMORY_DAYS) -> DataFrame:
    """Forecast of every station price of the last ``days`` drop dates from earlier dates alone.

    A station keeps its distance to the market: the forecast is the fuel's mean price on
    its last date before, plus the station's mean distance to that mean over its last ``memory`` priced days.
    Columns: external_id, category, price_date, price_eur, last_price, forecast.
    """
    means = prices.groupBy("category", "drop_date").agg(F.avg(F.col("price_eur").cast("double")).alias("market"))
    means = means.withColumn("market_before", F.lag("market").over(Window.partitionBy("category").orderBy("drop_date")))
    recent = prices.select("drop_date").distinct().orderBy(F.desc("drop_date")).limit(days)
    by_day = Window.partitionBy("external_id").orderBy("drop_date")
    distance = F.avg(F.col("price_eur").cast("double") - F.col("market")).over(by_day.rowsBetween(-memory, -1))
    return (prices.join(means, ["category", "drop_date"])
            .withColumn("last_price", F.lag("price_eur").over(by_day)).withColumn("distance", distance)
            .where(F.col("last_price").isNotNull() & (F.col("drop_date") >= recent.select(F.min("drop_date")).scalar()))
            .select("external_id", "category", F.col("drop_date").alias("price_date"), "price_eur", "last_price",
                    (F.col("market_before") + F.col("distance")).alias("forecast")))
