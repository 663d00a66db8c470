{valid},
cut AS (SELECT min(ts) AS c FROM (SELECT ts, sum(count(*)) OVER (ORDER BY ts) AS cum FROM valid GROUP BY ts)
        WHERE cum >= ceil(0.8 * (SELECT count(*) FROM valid))),
train AS (SELECT * FROM valid WHERE ts < (SELECT c FROM cut)),
test AS (SELECT * FROM valid WHERE ts >= (SELECT c FROM cut)),
f AS (SELECT user_id IN (SELECT user_id FROM train) AS user_seen, item_id IN (SELECT item_id FROM train) AS item_seen FROM test)
SELECT user_seen, item_seen, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM test) AS pct
FROM f GROUP BY 1, 2
