{latest},
w AS (SELECT r.run_id, r.run_name, r.params,
             (SELECT value FROM latest l WHERE l.run_id = r.run_id AND l.metric = 'rmse') AS rmse,
             (SELECT value FROM latest l WHERE l.run_id = r.run_id AND l.metric = 'mae') AS mae
      FROM runs r WHERE r.experiment = 'beauty/als')
SELECT row_number() OVER (ORDER BY rmse ASC NULLS LAST, run_id)::INTEGER AS position, run_id,
       coalesce(run_name, substr(run_id, 1, 8)) AS run,
       coalesce(round(rmse, 4), 0.0) AS rmse, coalesce(round(mae, 4), 0.0) AS mae,
       coalesce(params['rank'], '?') AS rank, coalesce(params['regParam'], '?') AS reg_param
FROM w
