{valid}
SELECT user_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
       coalesce(stddev_samp(rating), 0.0) AS std_rating, max(ts) AS last_activity
FROM valid GROUP BY user_id
