{valid}
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS idx, user_id, count(*) AS n_ratings
  FROM valid GROUP BY user_id)
WHERE idx < 200 ORDER BY idx
