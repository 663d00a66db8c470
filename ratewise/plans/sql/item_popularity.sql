{valid},
s AS (SELECT item_id, count(*) AS nb_ratings, avg(rating) AS avg_rating, sum(rating) / 5 AS score
      FROM valid GROUP BY item_id)
SELECT s.item_id, nb_ratings, avg_rating, score, p.title, p.main_category
FROM s LEFT JOIN products p ON s.item_id = p.item_id
ORDER BY score DESC, s.item_id
