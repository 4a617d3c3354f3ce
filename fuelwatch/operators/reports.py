"""Report queries over the marts: latest values, windows, wide series, rankings.

"Latest" always means the maximum date over the whole relation, computed as
an uncorrelated scalar subquery (one small aggregation job whose single
value then filters the scan), never a per-group maximum. Rankings run over
the handful of rows left after that filter, or use a top-k sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelwatch.operators import marts as M

STATION_FUELS = ["g95", "g98", "diesel"]
BULLETIN_FUELS = ["g95", "diesel"]


def latest_value(df: DataFrame, date_col: str) -> Column:
    """The maximum of ``date_col`` over the whole relation, as a scalar subquery."""
    return df.select(F.max(date_col)).scalar()


def latest_period(df: DataFrame, date_col: str) -> DataFrame:
    """Rows at the latest date of the whole relation."""
    return df.where(F.col(date_col) == latest_value(df, date_col))


def trailing_window(df: DataFrame, date_col: str, years: int = 3) -> DataFrame:
    """Rows on or after the latest date minus ``years`` calendar years (29 Feb -> 28 Feb)."""
    bound = F.add_months(latest_value(df, date_col), -12 * years)
    return df.where(F.col(date_col) >= bound)


def series_pivot(long: DataFrame, date_col: str, key_col: str, value_col: str,
                 keys: list[str], names: list[str] | None = None) -> DataFrame:
    """Long series to wide: one row per date, one column per key; gaps are null.

    More than one value per date and key is an error, raised when the rows
    are computed.
    """
    names = names or keys
    aggs = []
    for key, name in zip(keys, names):
        hit = F.col(key_col) == key
        value = F.max(F.when(hit, F.col(value_col)))
        aggs.append(F.when(F.count_if(hit) <= 1, value)
                    .otherwise(F.raise_error(F.lit(f"several values per date for {key}"))
                               .cast(long.schema[value_col].dataType))
                    .alias(name))
    return long.groupBy(date_col).agg(*aggs)


def latest_pump_prices(national: DataFrame) -> DataFrame:
    """National averages on the latest station day. Columns: category, price_eur, price_date."""
    return (latest_period(national, "price_date")
            .select("category", "price_eur", "price_date")
            .orderBy("category"))


def latest_day_facts(station_facts: DataFrame) -> DataFrame:
    """Station facts of the latest collected day only.

    The latest day of any mart built from these facts is the latest
    ``collected_at``; filtering the facts first means only that day is
    aggregated, and the scalar-subquery filter reaches the snapshot scan.
    """
    return station_facts.where(
        F.col("collected_at") == station_facts.select(F.max("collected_at")).scalar())


def brand_price_gap(brand_spread: DataFrame, national: DataFrame) -> DataFrame:
    """Each brand's mean price against the national mean, per fuel and day.

    ``gap`` is brand mean minus national mean (positive: the brand is
    dearer), ``share`` the brand's share of the day's priced stations.
    Columns: name, category, price_date, avg_price_eur, national_price_eur,
    gap, n_stations, share.
    """
    nat = national.select("category", "price_date",
                          F.col("price_eur").alias("national_price_eur"), "n_products")
    return (brand_spread.join(nat, ["category", "price_date"], "inner")
            .select("name", "category", "price_date", "avg_price_eur", "national_price_eur",
                    (F.col("avg_price_eur") - F.col("national_price_eur")).cast("decimal(11,3)")
                    .alias("gap"),
                    "n_stations",
                    F.round(F.col("n_stations") / F.col("n_products"), 4).alias("share")))


def country_price_history(price_history_mart: DataFrame, country: str = "ES") -> DataFrame:
    """One country's bulletin history, wide by fuel. Columns: price_date, g95, diesel."""
    rows = price_history_mart.where((F.col("series") == "eu_bulletin")
                                    & (F.col("country") == country))
    return (series_pivot(rows, "price_date", "category", "price_eur", BULLETIN_FUELS)
            .orderBy("price_date"))


def country_comparison(spain_vs_eu: DataFrame, fuel: str = "g95",
                       countries: tuple[str, ...] = ("ES", "FR", "DE", "EU"),
                       years: int = 3) -> DataFrame:
    """Recent weekly prices of one fuel, one column per country (lower-case names)."""
    recent = trailing_window(spain_vs_eu, "week", years)
    rows = recent.where((F.col("category") == fuel) & F.col("country").isin(list(countries)))
    return (series_pivot(rows, "week", "country", "price_eur", list(countries),
                         [c.lower() for c in countries])
            .orderBy("week"))


def province_extremes(regional: DataFrame, fuel: str = "g95", k: int = 5) -> DataFrame:
    """The k cheapest and k dearest provinces on the spread mart's latest day.

    Both sides keep ascending order (average, then name, nulls last), so
    rank k on the dearest side is the dearest province. Each side is a top-k
    sort; ranks are numbered over those k rows only.
    Columns: side, rank, name, avg_price_eur, n_stations.
    """
    day = regional.where((F.col("dimension") == "province") & (F.col("category") == fuel)
                         & (F.col("price_date") == latest_value(regional, "price_date")))
    ascending = [F.col("avg_price_eur").asc(), F.col("name").asc_nulls_last()]
    descending = [F.col("avg_price_eur").desc(), F.col("name").desc_nulls_first()]
    cheapest = (day.orderBy(*ascending).limit(k)
                .withColumn("rank", F.row_number().over(Window.orderBy(*ascending)))
                .withColumn("side", F.lit("cheapest")))
    dearest = (day.orderBy(*descending).limit(k)
               .withColumn("rank", F.row_number().over(Window.orderBy(*ascending)))
               .withColumn("side", F.lit("dearest")))
    return (cheapest.unionByName(dearest)
            .select("side", F.col("rank").cast("int").alias("rank"), "name", "avg_price_eur",
                    "n_stations"))


def tax_share_ranking(spain_vs_eu: DataFrame, fuel: str = "g95") -> DataFrame:
    """Countries by tax share in the latest week, highest first, null shares first.

    Columns: rank, country, tax_share.
    """
    week = latest_period(spain_vs_eu, "week").where(F.col("category") == fuel)
    order = Window.orderBy(F.col("tax_share").desc_nulls_first(), F.col("country").asc())
    return week.select(F.row_number().over(order).cast("int").alias("rank"), "country",
                       "tax_share")


def series_last_value(spain_vs_eu: DataFrame) -> DataFrame:
    """Last non-null point per (country, fuel). Columns: country, category, last_date, last_value."""
    return (spain_vs_eu.where(F.col("price_eur").isNotNull())
            .groupBy("country", "category")
            .agg(F.max("week").alias("last_date"),
                 F.max_by("price_eur", "week").alias("last_value")))


def station_vs_bulletin_weekly(price_history_mart: DataFrame) -> DataFrame:
    """National station mean against the published Spanish price on bulletin dates.

    Columns: category, price_date, station_avg, bulletin_price, gap, n_products.
    """
    stations = price_history_mart.where(F.col("series") == "es_stations").select(
        "category", "price_date", F.col("price_eur").alias("station_avg"), "n_products")
    bulletin = price_history_mart.where((F.col("series") == "eu_bulletin")
                                        & (F.col("country") == "ES")).select(
        "category", "price_date", F.col("price_eur").alias("bulletin_price"))
    return (stations.join(bulletin, ["category", "price_date"], "inner")
            .select("category", "price_date", "station_avg", "bulletin_price",
                    (F.col("station_avg") - F.col("bulletin_price")).cast("decimal(11,3)")
                    .alias("gap"),
                    "n_products"))


def weekly_province_gap(station_facts: DataFrame, bulletin_facts: DataFrame) -> DataFrame:
    """Each province's station mean against the published Spanish price on bulletin dates.

    Station prices of other days are left out before they are aggregated.
    Columns: province, category, price_date, station_avg, n_stations, bulletin_price, gap.
    """
    published = bulletin_facts.where(F.col("country") == "ES").select(
        "category", "collected_at", F.col("price_eur").alias("bulletin_price"))
    spread = M.province_spread(station_facts.join(published, ["category", "collected_at"], "left_semi"))
    return (spread.join(published.withColumnRenamed("collected_at", "price_date"), ["category", "price_date"])
            .select(F.col("name").alias("province"), "category", "price_date",
                    F.col("avg_price_eur").alias("station_avg"), "n_stations", "bulletin_price",
                    (F.col("avg_price_eur") - F.col("bulletin_price")).cast("decimal(11,3)").alias("gap")))


def province_price_quantiles(station_facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per province, fuel and day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    it aggregates partially before the shuffle and returns prices that occur
    in the group, with rank error at most n / accuracy.
    Columns: name, category, price_date, p10, p50, p90, n_stations.
    """
    q = F.percentile_approx("price_eur", [0.1, 0.5, 0.9], accuracy)
    return (station_facts
            .groupBy(F.col("province").alias("name"), "category",
                     F.col("collected_at").alias("price_date"))
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n_stations"))
            .select("name", "category", "price_date",
                    F.col("q")[0].cast("decimal(10,3)").alias("p10"),
                    F.col("q")[1].cast("decimal(10,3)").alias("p50"),
                    F.col("q")[2].cast("decimal(10,3)").alias("p90"),
                    "n_stations"))
