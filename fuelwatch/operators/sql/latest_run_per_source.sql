-- Highest-id run per source among the eight most recent runs.
WITH recent AS (
    SELECT r.id, r.started_at, s.name, r.status
    FROM load_runs r JOIN feed_sources s ON s.id = r.source_id
    ORDER BY r.id DESC LIMIT 8
)
SELECT name, max(id) AS id, arg_max(started_at, id) AS started_at, arg_max(status, id) AS status
FROM recent GROUP BY name
