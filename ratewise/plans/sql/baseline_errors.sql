{valid},
cut AS (SELECT min(ts) AS c FROM (SELECT ts, sum(count(*)) OVER (ORDER BY ts) AS cum FROM valid GROUP BY ts)
        WHERE cum >= ceil(0.8 * (SELECT count(*) FROM valid))),
train AS (SELECT * FROM valid WHERE ts < (SELECT c FROM cut)),
test AS (SELECT * FROM valid WHERE ts >= (SELECT c FROM cut)),
m AS (SELECT avg(rating) AS g FROM train),
im AS (SELECT item_id, avg(rating) AS a FROM train GROUP BY item_id),
p AS (SELECT t.rating, (SELECT g FROM m) AS gp, coalesce(im.a, (SELECT g FROM m)) AS ip
      FROM test t LEFT JOIN im ON t.item_id = im.item_id)
SELECT 'global_mean' AS predictor, count(*) AS n_rows, sqrt(avg((gp - rating) ^ 2)) AS rmse, avg(abs(gp - rating)) AS mae FROM p
UNION ALL
SELECT 'item_mean', count(*), sqrt(avg((ip - rating) ^ 2)), avg(abs(ip - rating)) FROM p
