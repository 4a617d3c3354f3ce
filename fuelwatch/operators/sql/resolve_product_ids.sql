-- Incoming priced rows of the 2025-06-02 drop with their stored product id.
-- one row per fuel with a well-formed price.
WITH bad AS (
    SELECT DISTINCT source_path FROM station_feed
    WHERE ideess IS NULL OR rotulo IS NULL OR provincia IS NULL OR municipio IS NULL
       OR direccion IS NULL
       OR EXISTS (
           SELECT 1 FROM (VALUES (precio_gasolina_95_e5, 'p'), (precio_gasolina_98_e5, 'p'),
                                 (precio_gasoleo_a, 'p'), (latitud, 'c'),
                                 (longitud_wgs84, 'c')) v(raw, kind)
           WHERE raw IS NOT NULL
             AND regexp_replace(raw, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> ''
             AND NOT regexp_full_match(
                 regexp_replace(raw, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
                 CASE kind WHEN 'p' THEN '[0-9]+([,.][0-9]+)?'
                           ELSE '[+-]?[0-9]+([,.][0-9]+)?' END))
), latest AS (
    SELECT * FROM station_feed
    WHERE source_path NOT IN (SELECT source_path FROM bad)
    QUALIFY row_number() OVER (PARTITION BY source_path, ideess ORDER BY list_pos DESC) = 1
), fuels AS (
    SELECT source_path, ideess, rotulo, municipio, f.category, f.raw
    FROM latest, LATERAL (VALUES ('g95', precio_gasolina_95_e5),
                                 ('g98', precio_gasolina_98_e5),
                                 ('diesel', precio_gasoleo_a)) AS f(category, raw)
), parsed AS (
    SELECT *, regexp_replace(raw, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS t FROM fuels
), priced AS (
    SELECT *, rpad(coalesce(regexp_extract(t, '[,.]([0-9]+)$', 1), ''), 4, '0') AS frac
    FROM parsed WHERE regexp_full_match(t, '[0-9]+([,.][0-9]+)?')
)
, incoming AS (
SELECT CAST(regexp_extract(source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
       ideess || ':' || category AS external_id, ideess, category,
       rotulo || ' — ' || municipio || ' (' || category || ')' AS title,
       CAST(CAST(CAST(regexp_extract(t, '^([0-9]+)', 1) AS HUGEINT) * 1000
                 + CAST(substr(frac, 1, 3) AS INTEGER)
                 + CASE WHEN substr(frac, 4, 1) >= '5' THEN 1 ELSE 0 END
            AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS price_eur
FROM priced
)
SELECT i.drop_date, i.external_id, i.price_eur, p.id AS product_id
FROM incoming i
LEFT JOIN (SELECT p.external_id, p.id FROM product_catalog p
           JOIN feed_sources s ON s.id = p.source_id WHERE s.name = 'fuel_es') p
  ON p.external_id = i.external_id
WHERE i.drop_date = DATE '2025-06-02'
