{valid}
SELECT user_id, count(*) AS nb_ratings FROM valid GROUP BY user_id HAVING count(*) < 3
