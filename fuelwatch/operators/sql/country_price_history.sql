-- Spain's bulletin history, one column per fuel.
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
)
SELECT price_date, max(price_eur) FILTER (WHERE category = 'g95') AS g95,
       max(price_eur) FILTER (WHERE category = 'diesel') AS diesel
FROM history WHERE series = 'eu_bulletin' AND country = 'ES' GROUP BY price_date
