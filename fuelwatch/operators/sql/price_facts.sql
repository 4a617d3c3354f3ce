-- Station snapshots with product key and current attributes.
WITH facts AS (
    SELECT ps.product_id, p.external_id, p.category, ps.collected_at, ps.price_eur,
           ps.price_pre_tax_eur, p.attrs.brand AS brand, p.attrs.province AS province,
           p.attrs.country AS country, s.name AS source,
           CAST(ps.price_eur * 1000 AS BIGINT) AS mills
    FROM price_history ps
    JOIN product_catalog p ON p.id = ps.product_id
    JOIN feed_sources s ON s.id = p.source_id
)
SELECT product_id, external_id, category, collected_at, price_eur, price_pre_tax_eur, brand, province, country
FROM facts WHERE source = 'fuel_es'
