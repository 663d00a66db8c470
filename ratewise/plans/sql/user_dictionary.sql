{valid}
SELECT user_id AS id, (row_number() OVER (ORDER BY count(*) DESC, user_id ASC) - 1)::INTEGER AS idx, count(*) AS n
FROM valid GROUP BY user_id
