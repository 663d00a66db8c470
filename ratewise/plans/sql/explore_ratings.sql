{valid},
activity AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id),
m AS (SELECT count(*) AS n_total, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
             count(*) FILTER (WHERE rating = 5.0) AS n_five_star FROM valid),
c AS (SELECT count(*) FILTER (WHERE n < 3) AS n_cold FROM activity)
SELECT n_total, n_users, n_items,
       CASE WHEN n_users * n_items = 0 THEN NULL ELSE 100.0 * n_total / (n_users::DOUBLE * n_items) END AS density,
       n_five_star, n_cold,
       CASE WHEN n_users = 0 THEN NULL ELSE 100.0 * n_cold / n_users END AS pct_cold
FROM m, c
