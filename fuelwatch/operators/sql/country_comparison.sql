-- Recent g95 prices of ES, FR, DE and EU, one column per country.
WITH facts AS (
    SELECT ps.product_id, p.external_id, p.category, ps.collected_at, ps.price_eur,
           ps.price_pre_tax_eur, p.attrs.brand AS brand, p.attrs.province AS province,
           p.attrs.country AS country, s.name AS source,
           CAST(ps.price_eur * 1000 AS BIGINT) AS mills
    FROM price_history ps
    JOIN product_catalog p ON p.id = ps.product_id
    JOIN feed_sources s ON s.id = p.source_id
), spain AS (
    SELECT collected_at AS week, country, category, price_eur, price_pre_tax_eur,
           CASE WHEN price_pre_tax_eur IS NULL OR price_eur = 0 THEN NULL ELSE CAST(CAST(sign(CAST(price_eur * 1000 AS BIGINT) - CAST(price_pre_tax_eur * 1000 AS BIGINT)) * sign(CAST(price_eur * 1000 AS BIGINT)) * ((2000 * abs(CAST(price_eur * 1000 AS BIGINT) - CAST(price_pre_tax_eur * 1000 AS BIGINT)) + abs(CAST(price_eur * 1000 AS BIGINT))) // (2 * abs(CAST(price_eur * 1000 AS BIGINT)))) AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(15, 3)) END AS tax_share
    FROM facts WHERE source = 'eu_bulletin' AND country IN ('ES', 'FR', 'PT', 'IT', 'DE', 'EU')
), recent AS (
    SELECT * FROM spain WHERE week >= CAST((SELECT max(week) FROM spain) - INTERVAL 3 YEAR AS DATE)
)
SELECT week, max(price_eur) FILTER (WHERE country = 'ES') AS es,
       max(price_eur) FILTER (WHERE country = 'FR') AS fr,
       max(price_eur) FILTER (WHERE country = 'DE') AS de,
       max(price_eur) FILTER (WHERE country = 'EU') AS eu
FROM recent WHERE category = 'g95' AND country IN ('ES', 'FR', 'DE', 'EU') GROUP BY week
