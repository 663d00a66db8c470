{latest},
best AS (SELECT run_id FROM scored WHERE experiment = 'beauty/neural' ORDER BY value, run_id LIMIT 1),
bystep AS (SELECT run_id, metric, step, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, value DESC) AS rn
    FROM run_metrics WHERE metric IN ('train_rmse', 'val_rmse') AND run_id IN (SELECT run_id FROM best)) WHERE rn = 1)
SELECT step, run_id, max(value) FILTER (WHERE metric = 'train_rmse') AS train_rmse,
       max(value) FILTER (WHERE metric = 'val_rmse') AS val_rmse
FROM bystep GROUP BY step, run_id
