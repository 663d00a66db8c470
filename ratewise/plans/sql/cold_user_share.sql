{valid},
activity AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id)
SELECT count(*) FILTER (WHERE n < 3) AS n_cold, count(*) AS n_users,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE n < 3) / count(*) END AS pct_cold
FROM activity
