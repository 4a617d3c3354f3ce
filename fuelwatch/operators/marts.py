"""Price facts and the three marts over the stored tables.

Every mart starts from :func:`price_facts`: snapshots joined to products and
the one source they belong to. History is labelled with each product's
*current* attributes. The join order is left to Catalyst and adaptive
execution: the sources side is a filtered handful of rows, and the products
side becomes a broadcast at run time only when its measured size allows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.functions import values as V

# Countries of the Spain-versus-neighbours comparison; EU is the published aggregate.
COMPARISON_COUNTRIES = ["ES", "FR", "PT", "IT", "DE", "EU"]


def price_facts(snapshots: DataFrame, products: DataFrame, sources: DataFrame,
                source_name: str) -> DataFrame:
    """Snapshots of one source with product key, category and current attributes.

    Snapshots that carry a source_id are read from that source's partitions only.
    Columns: product_id, external_id, category, collected_at, price_eur,
    price_pre_tax_eur, brand, province, country.
    """
    source_ids = sources.where(F.col("name") == source_name).select(
        F.col("id").alias("source_id"))
    if "source_id" in snapshots.columns:
        snapshots = snapshots.join(source_ids, "source_id", "left_semi")
    owned = (products.join(source_ids, "source_id", "left_semi")
             .select(F.col("id").alias("product_id"), "external_id", "category",
                     F.col("attrs.brand").alias("brand"),
                     F.col("attrs.province").alias("province"),
                     F.col("attrs.country").alias("country")))
    return (snapshots
            .select("product_id", "collected_at", "price_eur", "price_pre_tax_eur")
            .join(owned, "product_id", "inner")
            .select("product_id", "external_id", "category", "collected_at", "price_eur",
                    "price_pre_tax_eur", "brand", "province", "country"))


def _spread_aggs():
    return [V.exact_mean(F.col("price_eur")).alias("avg_price_eur"),
            F.min("price_eur").alias("min_price_eur"),
            F.max("price_eur").alias("max_price_eur"),
            F.count(F.lit(1)).alias("n_stations")]


def national_daily_avg(station_facts: DataFrame) -> DataFrame:
    """Columns: category, price_date, price_eur, n_products."""
    return (station_facts
            .groupBy("category", F.col("collected_at").alias("price_date"))
            .agg(V.exact_mean(F.col("price_eur")).alias("price_eur"),
                 F.count(F.lit(1)).alias("n_products")))


def attribute_spread(station_facts: DataFrame, attribute: str) -> DataFrame:
    """Spread per attribute value (province or brand), fuel and day.

    Mean, min, max and count are all partially aggregated before the
    shuffle, so a brand holding a large share of the rows costs one partial
    row per task. Columns: name, category, price_date, avg_price_eur,
    min_price_eur, max_price_eur, n_stations.
    """
    return (station_facts
            .groupBy(F.col(attribute).alias("name"), "category",
                     F.col("collected_at").alias("price_date"))
            .agg(*_spread_aggs()))


def province_spread(station_facts: DataFrame) -> DataFrame:
    return attribute_spread(station_facts, "province")


def brand_spread(station_facts: DataFrame) -> DataFrame:
    return attribute_spread(station_facts, "brand")


def mart_regional_spread(station_facts: DataFrame) -> DataFrame:
    """Province and brand spreads from one scan, using grouping sets.

    ``grouping()`` labels each row, so a null province and a null brand stay
    apart. Columns: dimension, name, category, price_date, avg_price_eur,
    min_price_eur, max_price_eur, n_stations.
    """
    grouped = (station_facts
               .select("province", "brand", "category",
                       F.col("collected_at").alias("price_date"), "price_eur")
               .groupingSets([["province", "category", "price_date"],
                              ["brand", "category", "price_date"]],
                             "province", "brand", "category", "price_date")
               .agg(*_spread_aggs(), F.grouping("province").alias("_gp")))
    return grouped.select(
        F.when(F.col("_gp") == 0, F.lit("province")).otherwise(F.lit("brand")).alias("dimension"),
        F.when(F.col("_gp") == 0, F.col("province")).otherwise(F.col("brand")).alias("name"),
        "category", "price_date", "avg_price_eur", "min_price_eur", "max_price_eur",
        "n_stations")


def mart_price_history(station_facts: DataFrame, bulletin_facts: DataFrame) -> DataFrame:
    """National station means as 'es_stations' plus every bulletin snapshot as 'eu_bulletin'.

    Columns: series, country, category, price_date, price_eur, price_pre_tax_eur, n_products.
    """
    stations = national_daily_avg(station_facts).select(
        F.lit("es_stations").alias("series"), F.lit("ES").alias("country"), "category",
        "price_date", "price_eur", F.lit(None).cast("decimal(10,3)").alias("price_pre_tax_eur"),
        "n_products")
    bulletin = bulletin_facts.select(
        F.lit("eu_bulletin").alias("series"), "country", "category",
        F.col("collected_at").alias("price_date"), "price_eur", "price_pre_tax_eur",
        F.lit(1).cast("bigint").alias("n_products"))
    return stations.unionByName(bulletin)


def tax_share(bulletin_facts: DataFrame) -> DataFrame:
    """Columns: country, category, week, price_eur, price_pre_tax_eur, tax_share."""
    return bulletin_facts.select(
        "country", "category", F.col("collected_at").alias("week"), "price_eur",
        "price_pre_tax_eur",
        V.tax_share(F.col("price_eur"), F.col("price_pre_tax_eur")).alias("tax_share"))


def mart_spain_vs_eu(bulletin_facts: DataFrame,
                     countries: list[str] | None = None) -> DataFrame:
    """Columns: week, country, category, price_eur, price_pre_tax_eur, tax_share."""
    countries = countries or COMPARISON_COUNTRIES
    return (tax_share(bulletin_facts.where(F.col("country").isin(countries)))
            .select("week", "country", "category", "price_eur", "price_pre_tax_eur",
                    "tax_share"))


class Marts:
    """The marts over one set of stored tables (sources, products, snapshots)."""

    def __init__(self, sources: DataFrame, products: DataFrame, snapshots: DataFrame):
        self.sources = sources
        self.products = products
        self.snapshots = snapshots

    def facts(self, source_name: str) -> DataFrame:
        return price_facts(self.snapshots, self.products, self.sources, source_name)

    @cached_property
    def station_facts(self) -> DataFrame:
        return self.facts(K.STATION_SOURCE)

    @property
    def bulletin_facts(self) -> DataFrame:
        return self.facts(K.BULLETIN_SOURCE)

    def mart_price_history(self) -> DataFrame:
        return mart_price_history(self.station_facts, self.bulletin_facts)

    def mart_regional_spread(self) -> DataFrame:
        return mart_regional_spread(self.station_facts)

    def mart_spain_vs_eu(self) -> DataFrame:
        return mart_spain_vs_eu(self.bulletin_facts)
