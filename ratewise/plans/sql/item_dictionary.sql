{valid}
SELECT item_id AS id, (row_number() OVER (ORDER BY count(*) DESC, item_id ASC) - 1)::INTEGER AS idx, count(*) AS n
FROM valid GROUP BY item_id
