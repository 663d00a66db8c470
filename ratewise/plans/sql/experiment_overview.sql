{latest}
SELECT r.experiment, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       count(*) FILTER (WHERE s.value IS NULL) AS n_missing,
       min(s.value) AS best_value
FROM runs r LEFT JOIN scored s ON s.run_id = r.run_id GROUP BY r.experiment
