{valid},
s AS (SELECT item_id, count(*) AS nb_ratings, avg(rating) AS avg_rating, sum(rating) / 5 AS score
      FROM valid GROUP BY item_id),
c AS (SELECT item_id, title, main_category FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, title DESC NULLS LAST) AS rn
        FROM products) WHERE rn = 1)
SELECT s.item_id, nb_ratings, avg_rating, score, c.title, c.main_category FROM s LEFT JOIN c ON s.item_id = c.item_id
