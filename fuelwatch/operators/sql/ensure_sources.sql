-- Sources after adding fuel_es and eu_bulletin when their names are missing.
WITH wanted(pos, name, kind, base_url) AS (VALUES
    (0, 'fuel_es', 'api', 'https://fuel-api.example/rest/prices/stations/'),
    (1, 'eu_bulletin', 'html', 'https://energy-bulletin.example/data-and-analysis/weekly-bulletin_en')
), missing AS (
    SELECT * FROM wanted WHERE name NOT IN (SELECT name FROM feed_sources)
)
SELECT name, id, kind, base_url FROM feed_sources
UNION ALL
SELECT name, (SELECT coalesce(max(id), 0) FROM feed_sources) + row_number() OVER (ORDER BY pos),
       kind, base_url
FROM missing
