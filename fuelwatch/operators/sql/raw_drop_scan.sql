-- Known raw files under a dated drop directory, routed to their source.
SELECT CAST(regexp_extract(path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
       CASE regexp_extract(path, '/([^/]+)$', 1)
            WHEN 'fuel_es.json.gz' THEN 'fuel_es' ELSE 'eu_bulletin' END AS source,
       path, modified_at, size_bytes
FROM raw_files
WHERE regexp_full_match(path, 'raw/[^/]+/(fuel_es\.json\.gz|eu_bulletin_history\.xlsx)')
