SELECT 'reviews' AS table_name, count(*) AS n_rows FROM reviews
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'requests', count(*) FROM requests
UNION ALL SELECT 'cache_entries', count(*) FROM cache_entries
UNION ALL SELECT 'runs', count(*) FROM runs
UNION ALL SELECT 'run_metrics', count(*) FROM run_metrics
