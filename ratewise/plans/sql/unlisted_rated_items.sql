{valid}
SELECT item_id, count(*) AS nb_ratings, max(ts) AS last_ts FROM valid
WHERE item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL)
GROUP BY item_id
