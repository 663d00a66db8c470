{latest}
SELECT experiment, run_id, run_name, metric, value FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY value, run_id) AS rn FROM scored) WHERE rn = 1
