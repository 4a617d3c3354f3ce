"""The three marts as SQL views over stored Parquet tables.

The views are SQL text over the tables' paths, so every query lists the files
anew and sees what has been written since the view was made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.operators.marts import COMPARISON_COUNTRIES

FACTS = """
WITH facts AS (
    SELECT s.collected_at, s.price_eur, s.price_pre_tax_eur, p.category, p.attrs.brand AS brand,
           p.attrs.province AS province, p.attrs.country AS country
    FROM parquet.`{snapshots}` s
    JOIN parquet.`{products}` p ON p.id = s.product_id
    JOIN parquet.`{sources}` o ON o.id = p.source_id{and_partition}
    WHERE o.name = '{source}'
)"""
MEAN = "CAST(round(sum(price_eur) / count(price_eur), 3) AS DECIMAL(10, 3))"
NATIONAL = f"""
SELECT 'es_stations' AS series, 'ES' AS country, category, collected_at AS price_date, {MEAN} AS price_eur,
       CAST(NULL AS DECIMAL(10, 3)) AS price_pre_tax_eur, count(*) AS n_products
FROM facts GROUP BY category, collected_at"""
BULLETIN = """
SELECT 'eu_bulletin' AS series, country, category, collected_at AS price_date, price_eur, price_pre_tax_eur,
       1L AS n_products
FROM facts"""
SPREAD = f"""
SELECT if(grouping(province) = 0, 'province', 'brand') AS dimension,
       if(grouping(province) = 0, province, brand) AS name, category, collected_at AS price_date,
       {MEAN} AS avg_price_eur, min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur,
       count(*) AS n_stations
FROM facts
GROUP BY GROUPING SETS ((province, category, collected_at), (brand, category, collected_at))"""
COMPARISON = f"""
SELECT collected_at AS week, country, category, price_eur, price_pre_tax_eur,
       CAST(round((price_eur - price_pre_tax_eur) / nullif(price_eur, 0), 3) AS DECIMAL(15, 3)) AS tax_share
FROM facts WHERE country IN ({", ".join(f"'{c}'" for c in COMPARISON_COUNTRIES)})"""


def create_mart_views(spark: SparkSession, sources: str, products: str, snapshots: str,
                      lasting: bool = False, by_source: bool = False) -> DataFrame:
    """Create or replace the mart views over the tables at these paths.

    They end with the session, or are kept in the current database if ``lasting``.
    With ``by_source``, the snapshots are partitioned by ``source_id``, and a view reads one source's.
    Returns one row per view: view_name and n_rows.
    """
    facts = {name: FACTS.format(sources=sources, products=products, snapshots=snapshots, source=name,
                                  and_partition=" AND o.id = s.source_id" if by_source else "")
             for name in (K.STATION_SOURCE, K.BULLETIN_SOURCE)}
    stations, bulletin = facts.values()
    views = {
        "mart_price_history": f"SELECT * FROM ({stations}{NATIONAL}) UNION ALL SELECT * FROM ({bulletin}{BULLETIN})",
        "mart_regional_spread": stations + SPREAD,
        "mart_spain_vs_eu": bulletin + COMPARISON,
    }
    kind, prefix = ("", f"{spark.catalog.currentDatabase()}.") if lasting else ("TEMPORARY ", "")
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE {kind}VIEW {prefix}{name} AS {text}")
    return reduce(DataFrame.unionByName, [
        spark.table(prefix + name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("view_name"), "n_rows")
        for name in views])
