{valid},
repaired AS (SELECT translate(trim(user_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS user_id,
                    translate(trim(item_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS item_id,
                    rating, received_at, CASE WHEN ts BETWEEN 0 AND 31535999999 THEN ts * 1000 ELSE ts END AS ts FROM valid)
SELECT user_id, item_id, rating, ts, count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
FROM repaired
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC, rating DESC) = 1
