-- Journal row of loading the 2025-06-02 station drop: status and priced pair count.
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
), entries AS (
    SELECT DISTINCT ON (source_path, list_pos) * FROM station_feed
    WHERE source_path = 'raw/2025-06-02/fuel_es.json.gz'
), pairs AS (
    SELECT count(*) AS n FROM entries, LATERAL (VALUES (precio_gasolina_95_e5),
        (precio_gasolina_98_e5), (precio_gasoleo_a)) AS f(raw)
    WHERE regexp_full_match(regexp_replace(raw, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'),
                            '[0-9]+([,.][0-9]+)?')
), outcome AS (
    SELECT ('raw/2025-06-02/fuel_es.json.gz' IN (SELECT source_path FROM bad)) OR NOT coalesce((
        SELECT list_contains(content_keys, 'ListaEESSPrecio') FROM raw_files
        WHERE path = 'raw/2025-06-02/fuel_es.json.gz'), false) AS failed
)
SELECT DATE '2025-06-02' AS drop_date, 'fuel_es' AS source,
       CASE WHEN failed THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN failed THEN 0 ELSE (SELECT n FROM pairs) END AS items_ok,
       0 AS items_failed
FROM outcome
