{valid},
pairs AS (SELECT user_id, item_id, count(*) AS n, count(DISTINCT rating) AS r FROM valid GROUP BY 1, 2)
SELECT (SELECT count(*) FROM valid) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) AS n_distinct_rows,
       (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE n > 1) AS n_repeated_pairs,
       (SELECT count(*) FROM pairs WHERE r > 1) AS n_conflicting_pairs
