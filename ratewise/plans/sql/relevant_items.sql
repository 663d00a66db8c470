{dictionaries},
cut AS (SELECT min(ts) AS c FROM (SELECT ts, sum(count(*)) OVER (ORDER BY ts) AS cum FROM valid GROUP BY ts)
        WHERE cum >= ceil(0.8 * (SELECT count(*) FROM valid)))
SELECT user_idx, list(item_idx ORDER BY item_idx) AS relevant_items
FROM indexed WHERE ts >= (SELECT c FROM cut) AND rating >= 4.0 GROUP BY user_idx
