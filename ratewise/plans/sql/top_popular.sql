{valid},
s AS (SELECT item_id, count(*) AS nb_ratings, sum(rating) / 5 AS score FROM valid GROUP BY item_id),
j AS (SELECT s.item_id, score, nb_ratings, p.title, p.main_category FROM s LEFT JOIN products p ON s.item_id = p.item_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC, item_id, title ASC NULLS FIRST, main_category ASC NULLS FIRST)::INTEGER AS rank,
         item_id, score, nb_ratings, title, main_category FROM j)
WHERE rank <= 100
