-- Healthy when every source's latest recent run is ok and started less than 3 days before 2025-04-25.
WITH recent AS (
    SELECT r.id, r.started_at, s.name, r.status
    FROM load_runs r JOIN feed_sources s ON s.id = r.source_id
    ORDER BY r.id DESC LIMIT 8
), latest AS (
    SELECT name, arg_max(started_at, id) AS started_at, arg_max(status, id) AS status
    FROM recent GROUP BY name
), outcome AS (
    SELECT count(*) > 0 AND coalesce(bool_and(status = 'ok'
               AND TIMESTAMPTZ '2025-04-25 00:00:00+00' - started_at < INTERVAL 3 DAY), false)
           AS healthy
    FROM latest
)
SELECT healthy, CASE WHEN healthy THEN 'OPERATIONAL' ELSE 'STALE' END AS status FROM outcome
