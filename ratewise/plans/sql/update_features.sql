{valid},
sides AS (SELECT 'user' AS side, user_id AS id, rating, ts, received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00' AS old FROM valid
          UNION ALL
          SELECT 'item', item_id, rating, ts, received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00' FROM valid),
measured AS (SELECT side, id, count(*) FILTER (old) AS n_old, count(*) AS n_ratings, avg(rating) AS avg_rating,
                    coalesce(stddev_samp(rating), 0.0) AS std_rating, max(ts) AS last_activity FROM sides GROUP BY ALL)
SELECT side, id, CAST(row_number() OVER (PARTITION BY side ORDER BY n_old DESC, n_ratings * (n_old = 0)::INT DESC, id) - 1 AS INTEGER) AS idx,
       n_ratings, avg_rating, std_rating, last_activity
FROM measured
