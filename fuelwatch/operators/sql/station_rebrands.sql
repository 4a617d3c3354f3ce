-- Brand changes between consecutive drops of each station (latest entry per drop).
WITH latest AS (
    SELECT ideess, CAST(regexp_extract(source_path, '^raw/([^/]+)/', 1) AS DATE) AS drop_date,
           rotulo AS brand
    FROM station_feed WHERE ideess IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_path, ideess ORDER BY list_pos DESC) = 1
), paired AS (
    SELECT ideess, drop_date, brand,
           lag(drop_date) OVER (PARTITION BY ideess ORDER BY drop_date) AS previous_date,
           lag(brand) OVER (PARTITION BY ideess ORDER BY drop_date) AS previous_brand
    FROM latest
)
SELECT ideess, drop_date, previous_date, previous_brand, brand
FROM paired
WHERE previous_date IS NOT NULL AND brand IS DISTINCT FROM previous_brand
