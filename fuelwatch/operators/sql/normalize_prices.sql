-- Every non-null raw price of each distinct feed entry, classified and parsed.
-- The price is rebuilt from its digits in mills, rounding half away from zero.
WITH entries AS (
    SELECT DISTINCT ON (source_path, list_pos) * FROM station_feed
), fields AS (
    SELECT source_path, list_pos, 'g95' AS category, precio_gasolina_95_e5 AS raw FROM entries
    UNION ALL SELECT source_path, list_pos, 'g98', precio_gasolina_98_e5 FROM entries
    UNION ALL SELECT source_path, list_pos, 'diesel', precio_gasoleo_a FROM entries
), trimmed AS (
    SELECT *, regexp_replace(raw, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS t
    FROM fields WHERE raw IS NOT NULL
), classified AS (
    SELECT *,
           CASE WHEN t = '' THEN 'blank'
                WHEN regexp_full_match(t, '[0-9]+([,.][0-9]+)?') THEN 'ok'
                ELSE 'garbage' END AS status,
           rpad(coalesce(nullif(regexp_extract(t, '[,.]([0-9]+)$', 1), ''), ''), 4, '0') AS frac
    FROM trimmed
)
SELECT source_path, list_pos, category, raw, status,
       CASE WHEN status = 'ok' THEN CAST(CAST(
           CAST(regexp_extract(t, '^([0-9]+)', 1) AS HUGEINT) * 1000
           + CAST(substr(frac, 1, 3) AS INTEGER)
           + CASE WHEN substr(frac, 4, 1) >= '5' THEN 1 ELSE 0 END
           AS DECIMAL(18, 0)) * 0.001 AS DECIMAL(10, 3)) END AS price_eur
FROM classified
