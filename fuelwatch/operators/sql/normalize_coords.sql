-- Coordinates of each distinct entry as doubles; ok when neither is garbage.
WITH entries AS (SELECT DISTINCT ON (source_path, list_pos) * FROM station_feed)
SELECT source_path, list_pos, CASE WHEN regexp_full_match(regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?') THEN CAST(replace(regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?') THEN CAST(replace(regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS lon,
       NOT ((latitud IS NOT NULL AND regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?')) OR (longitud_wgs84 IS NOT NULL AND regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?'))) AS ok
FROM entries
