-- Attribute struct of each usable distinct entry, text fields verbatim.
WITH entries AS (SELECT DISTINCT ON (source_path, list_pos) * FROM station_feed)
SELECT source_path, list_pos, ideess,
       {'brand': rotulo, 'province': provincia, 'municipality': municipio, 'address': direccion,
        'lat': CASE WHEN regexp_full_match(regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?') THEN CAST(replace(regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END, 'lon': CASE WHEN regexp_full_match(regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?') THEN CAST(replace(regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END,
        'country': CAST(NULL AS VARCHAR)} AS attrs
FROM entries
WHERE rotulo IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL
  AND direccion IS NOT NULL AND NOT (latitud IS NOT NULL AND regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(latitud, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?')) AND NOT (longitud_wgs84 IS NOT NULL AND regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(longitud_wgs84, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g'), '[+-]?[0-9]+([,.][0-9]+)?'))
