-- Row counts of the three mart views.
WITH facts AS (
    SELECT ps.product_id, p.external_id, p.category, ps.collected_at, ps.price_eur,
           ps.price_pre_tax_eur, p.attrs.brand AS brand, p.attrs.province AS province,
           p.attrs.country AS country, s.name AS source,
           CAST(ps.price_eur * 1000 AS BIGINT) AS mills
    FROM price_history ps
    JOIN product_catalog p ON p.id = ps.product_id
    JOIN feed_sources s ON s.id = p.source_id
), national AS (
    SELECT category, collected_at AS price_date, CAST(CAST(CASE WHEN sum(mills) >= 0 THEN (2 * sum(mills) + count(*)) // (2 * count(*)) ELSE -((2 * (-sum(mills)) + count(*)) // (2 * count(*))) END AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS price_eur, count(*) AS n_products
    FROM facts WHERE source = 'fuel_es' GROUP BY ALL
), history AS (
    SELECT 'es_stations' AS series, 'ES' AS country, category, price_date, price_eur,
           CAST(NULL AS DECIMAL(10, 3)) AS price_pre_tax_eur, n_products
    FROM national
    UNION ALL
    SELECT 'eu_bulletin', country, category, collected_at, price_eur, price_pre_tax_eur, 1
    FROM facts WHERE source = 'eu_bulletin'
), regional AS (
    SELECT 'province' AS dimension, * FROM (SELECT province AS name, category, collected_at AS price_date,
       CAST(CAST(CASE WHEN sum(mills) >= 0 THEN (2 * sum(mills) + count(*)) // (2 * count(*)) ELSE -((2 * (-sum(mills)) + count(*)) // (2 * count(*))) END AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS avg_price_eur,
       min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur, count(*) AS n_stations
FROM facts WHERE source = 'fuel_es' GROUP BY ALL)
    UNION ALL
    SELECT 'brand', * FROM (SELECT brand AS name, category, collected_at AS price_date,
       CAST(CAST(CASE WHEN sum(mills) >= 0 THEN (2 * sum(mills) + count(*)) // (2 * count(*)) ELSE -((2 * (-sum(mills)) + count(*)) // (2 * count(*))) END AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS avg_price_eur,
       min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur, count(*) AS n_stations
FROM facts WHERE source = 'fuel_es' GROUP BY ALL)
), spain AS (
    SELECT collected_at AS week, country, category, price_eur, price_pre_tax_eur,
           CASE WHEN price_pre_tax_eur IS NULL OR price_eur = 0 THEN NULL ELSE CAST(CAST(sign(CAST(price_eur * 1000 AS BIGINT) - CAST(price_pre_tax_eur * 1000 AS BIGINT)) * sign(CAST(price_eur * 1000 AS BIGINT)) * ((2000 * abs(CAST(price_eur * 1000 AS BIGINT) - CAST(price_pre_tax_eur * 1000 AS BIGINT)) + abs(CAST(price_eur * 1000 AS BIGINT))) // (2 * abs(CAST(price_eur * 1000 AS BIGINT)))) AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(15, 3)) END AS tax_share
    FROM facts WHERE source = 'eu_bulletin' AND country IN ('ES', 'FR', 'PT', 'IT', 'DE', 'EU')
)
SELECT 'mart_price_history' AS view_name, (SELECT count(*) FROM history) AS n_rows
UNION ALL SELECT 'mart_regional_spread', (SELECT count(*) FROM regional)
UNION ALL SELECT 'mart_spain_vs_eu', (SELECT count(*) FROM spain)
