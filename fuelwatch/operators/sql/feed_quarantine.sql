-- Unusable values of distinct feed entries: garbage prices, missing required
-- fields, coordinates that are neither blank nor numbers.
WITH entries AS (
    SELECT DISTINCT ON (source_path, list_pos) * FROM station_feed
), checks AS (
    SELECT source_path, list_pos, ideess, f.field, f.raw, f.kind
    FROM entries,
    LATERAL (VALUES
        ('precio_gasolina_95_e5', precio_gasolina_95_e5, 'price'),
        ('precio_gasolina_98_e5', precio_gasolina_98_e5, 'price'),
        ('precio_gasoleo_a', precio_gasoleo_a, 'price'),
        ('ideess', ideess, 'required'),
        ('rotulo', rotulo, 'required'),
        ('provincia', provincia, 'required'),
        ('municipio', municipio, 'required'),
        ('direccion', direccion, 'required'),
        ('latitud', latitud, 'coord'),
        ('longitud_wgs84', longitud_wgs84, 'coord')) AS f(field, raw, kind)
), checked AS (
    SELECT *, regexp_replace(raw, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS t FROM checks
)
SELECT CAST(regexp_extract(source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
       source_path, list_pos, ideess, field,
       CASE kind WHEN 'price' THEN 'garbage_price' WHEN 'required' THEN 'missing_field'
                 ELSE 'bad_coordinate' END AS problem,
       CASE WHEN kind = 'required' THEN NULL ELSE raw END AS raw
FROM checked
WHERE (kind = 'price' AND raw IS NOT NULL AND t <> ''
       AND NOT regexp_full_match(t, '[0-9]+([,.][0-9]+)?'))
   OR (kind = 'required' AND raw IS NULL)
   OR (kind = 'coord' AND raw IS NOT NULL AND t <> ''
       AND NOT regexp_full_match(t, '[+-]?[0-9]+([,.][0-9]+)?'))
