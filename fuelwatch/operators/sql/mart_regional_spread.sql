-- Province and brand spreads stacked.
WITH facts AS (
    SELECT ps.product_id, p.external_id, p.category, ps.collected_at, ps.price_eur,
           ps.price_pre_tax_eur, p.attrs.brand AS brand, p.attrs.province AS province,
           p.attrs.country AS country, s.name AS source,
           CAST(ps.price_eur * 1000 AS BIGINT) AS mills
    FROM price_history ps
    JOIN product_catalog p ON p.id = ps.product_id
    JOIN feed_sources s ON s.id = p.source_id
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
)
SELECT * FROM regional
