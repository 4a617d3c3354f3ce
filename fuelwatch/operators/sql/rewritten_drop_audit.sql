-- Drops never loaded successfully, or changed after their last successful load.
WITH drops AS (
    SELECT CAST(regexp_extract(path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
           CASE regexp_extract(path, '/([^/]+)$', 1)
                WHEN 'fuel_es.json.gz' THEN 'fuel_es' ELSE 'eu_bulletin' END AS source,
           path, modified_at
    FROM raw_files
    WHERE regexp_full_match(path, 'raw/[^/]+/(fuel_es\.json\.gz|eu_bulletin_history\.xlsx)')
), ok AS (
    SELECT r.drop_date, s.name AS source, max(r.started_at) AS last_ok_start
    FROM load_runs r JOIN feed_sources s ON s.id = r.source_id
    WHERE r.status = 'ok' GROUP BY ALL
)
SELECT d.drop_date, d.source, d.path, d.modified_at, ok.last_ok_start,
       CASE WHEN ok.last_ok_start IS NULL THEN 'never_loaded' ELSE 'changed_after_load' END AS reason
FROM drops d LEFT JOIN ok USING (drop_date, source)
WHERE ok.last_ok_start IS NULL OR d.modified_at > ok.last_ok_start
