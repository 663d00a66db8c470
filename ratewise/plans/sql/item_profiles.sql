{valid},
s AS (SELECT item_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
             coalesce(stddev_samp(rating), 0.0) AS std_rating, sum(rating) / 5 AS popularity_score
      FROM valid GROUP BY item_id)
SELECT s.item_id, total_ratings, avg_rating, std_rating, coalesce(p.title, 'Unknown') AS title,
       coalesce(CASE WHEN regexp_full_match(trim(p.price), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(p.price)::DOUBLE END, 0.0) AS price,
       coalesce(p.main_category, 'Unknown') AS main_category, popularity_score
FROM s LEFT JOIN products p ON s.item_id = p.item_id
