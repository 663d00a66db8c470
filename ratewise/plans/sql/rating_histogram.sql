{valid}
SELECT rating, count(*) AS n_ratings FROM valid GROUP BY rating ORDER BY rating
