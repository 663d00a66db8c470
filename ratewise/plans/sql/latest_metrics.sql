-- Shared prefix: each run's latest value of each metric (greatest step, then
-- latest logged_at, then greatest value), and the main metric per run.
WITH latest AS (
  SELECT run_id, metric, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, value DESC) AS rn
    FROM run_metrics) WHERE rn = 1),
scored AS (
  SELECT r.experiment, r.run_id, r.run_name, l.metric, l.value FROM runs r JOIN latest l ON l.run_id = r.run_id
  AND l.metric = CASE WHEN r.experiment LIKE '%/als' THEN 'rmse' WHEN r.experiment LIKE '%/neural' THEN 'val_rmse' END)
