-- Arrivals loaded as a stream end equal to the archive applied onto the stored tables.
WITH -- one row per fuel with a well-formed price.
bad AS (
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
, priced_rows AS (
SELECT source_path, CAST(regexp_extract(source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
       ideess || ':' || category AS external_id, ideess, category,
       rotulo || ' — ' || municipio || ' (' || category || ')' AS title,
       CAST(CAST(CAST(regexp_extract(t, '^([0-9]+)', 1) AS HUGEINT) * 1000
                 + CAST(substr(frac, 1, 3) AS INTEGER)
                 + CASE WHEN substr(frac, 4, 1) >= '5' THEN 1 ELSE 0 END
            AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS price_eur
FROM priced
), cols AS (
    SELECT source_path, sheet, col_idx,
           regexp_extract(text_value, '^([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)$', 1) AS country,
           CASE regexp_extract(text_value, '_(euro95|diesel)$', 1)
                WHEN 'euro95' THEN 'g95' ELSE 'diesel' END AS category,
           CASE sheet WHEN 'Prices with taxes' THEN 'with_tax' ELSE 'wo_tax' END AS price_kind
    FROM bulletin_cells
    WHERE sheet IN ('Prices with taxes', 'Prices wo taxes') AND row_idx = 0 AND cell_type = 's'
      AND regexp_full_match(text_value, '[A-Z]{2}_price_(with|wo)_tax_(euro95|diesel)')
), weeks AS (
    SELECT source_path, sheet, row_idx, CAST(date_value AS DATE) AS week
    FROM bulletin_cells
    WHERE sheet IN ('Prices with taxes', 'Prices wo taxes') AND col_idx = 0 AND row_idx >= 3
      AND cell_type = 'd'
), cells AS (
    SELECT c.source_path, c.sheet, c.row_idx, c.col_idx, c.num_value, k.country, k.category,
           k.price_kind, w.week,
           CAST(CAST(round_even(CAST(CAST(c.num_value AS VARCHAR) AS DECIMAL(38, 12)), 0)
                     AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) AS price_per_litre
    FROM bulletin_cells c
    JOIN cols k USING (source_path, sheet, col_idx)
    JOIN weeks w USING (source_path, sheet, row_idx)
    WHERE c.cell_type = 'n' AND c.row_idx >= 3
), records AS (
    SELECT CAST(regexp_extract(source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
           source_path, country, category, week, price_kind,
           arg_max(price_per_litre, row_idx * 100000 + col_idx) AS price_per_litre
    FROM cells GROUP BY ALL
), merged AS (
    SELECT drop_date, source_path, country, category, week,
           max(price_per_litre) FILTER (WHERE price_kind = 'with_tax') AS with_tax,
           max(price_per_litre) FILTER (WHERE price_kind = 'wo_tax') AS wo_tax
    FROM records GROUP BY ALL
), drops AS (
    SELECT CAST(regexp_extract(path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
           CASE regexp_extract(path, '/([^/]+)$', 1)
                WHEN 'fuel_es.json.gz' THEN 'fuel_es' ELSE 'eu_bulletin' END AS source,
           path, content_keys
    FROM raw_files
    WHERE regexp_full_match(path, 'raw/[^/]+/(fuel_es\.json\.gz|eu_bulletin_history\.xlsx)')
), checked AS (
    SELECT *, CASE WHEN source = 'fuel_es' THEN
                   NOT coalesce(list_contains(content_keys, 'ListaEESSPrecio'), false)
                   OR path IN (SELECT source_path FROM bad)
              ELSE NOT (coalesce(list_contains(content_keys, 'Prices with taxes'), false)
                        AND coalesce(list_contains(content_keys, 'Prices wo taxes'), false))
              END AS failed,
              drop_date::VARCHAR || CASE source WHEN 'fuel_es' THEN '0' ELSE '1' END AS run_key
    FROM drops
), applied AS (
    SELECT * FROM checked
    WHERE run_key < coalesce((SELECT min(run_key) FROM checked WHERE failed), '9999')
), station_snaps AS (
    SELECT 'fuel_es' AS source, external_id, drop_date AS collected_at, price_eur,
           CAST(NULL AS DECIMAL(10, 3)) AS price_pre_tax_eur
    FROM priced_rows WHERE source_path IN (SELECT path FROM applied)
), bulletin_snaps AS (
    SELECT 'eu_bulletin' AS source, country || ':' || category AS external_id,
           week AS collected_at,
           arg_max({'p': with_tax, 'q': wo_tax}, drop_date) AS newest
    FROM merged
    WHERE with_tax IS NOT NULL AND source_path IN (SELECT path FROM applied)
    GROUP BY ALL
), replayed AS (
    SELECT * FROM station_snaps
    UNION ALL
    SELECT source, external_id, collected_at, newest.p, newest.q FROM bulletin_snaps
), stored AS (
    SELECT s.name AS source, p.external_id, ps.collected_at, ps.price_eur, ps.price_pre_tax_eur
    FROM price_history ps JOIN product_catalog p ON p.id = ps.product_id
    JOIN feed_sources s ON s.id = p.source_id
)
SELECT * FROM replayed
UNION ALL
SELECT * FROM stored
WHERE (source, external_id, collected_at) NOT IN (SELECT source, external_id, collected_at FROM replayed)
