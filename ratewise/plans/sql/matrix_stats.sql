{valid}
SELECT count(*) AS n_total, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT item_id)) END AS density
FROM valid
