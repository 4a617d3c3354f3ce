-- Row counts of the four stored tables, written and read back.
SELECT 'sources' AS table_name, count(*) AS n_rows, true AS present FROM feed_sources
UNION ALL SELECT 'products', count(*), true FROM product_catalog
UNION ALL SELECT 'price_snapshots', count(*), true FROM price_history
UNION ALL SELECT 'runs', count(*), true FROM load_runs
