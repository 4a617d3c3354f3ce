-- Distinct entries of listed station documents, raw strings as stored.
SELECT DISTINCT ON (f.source_path, f.list_pos)
       CAST(regexp_extract(f.source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
       f.source_path, f.list_pos, ideess, rotulo, provincia, municipio, direccion, latitud,
       longitud_wgs84, precio_gasolina_95_e5, precio_gasolina_98_e5, precio_gasoleo_a
FROM station_feed f
JOIN raw_files r ON r.path = f.source_path
WHERE regexp_full_match(r.path, 'raw/[0-9]{4}-[0-9]{2}-[0-9]{2}/fuel_es\.json\.gz')
