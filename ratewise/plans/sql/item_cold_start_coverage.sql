{valid},
cut AS (SELECT min(ts) AS c FROM (SELECT ts, sum(count(*)) OVER (ORDER BY ts) AS cum FROM valid GROUP BY ts)
        WHERE cum >= ceil(0.8 * (SELECT count(*) FROM valid))),
latest AS (SELECT item_id, main_category FROM products
           QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, main_category DESC NULLS LAST) = 1),
test AS (SELECT coalesce(l.main_category, 'Unknown') AS main_category, v.item_id,
                v.item_id NOT IN (SELECT item_id FROM valid WHERE ts < (SELECT c FROM cut)) AS cold
         FROM valid v LEFT JOIN latest l ON v.item_id = l.item_id WHERE v.ts >= (SELECT c FROM cut))
SELECT main_category, count(*) AS n_test, count(*) FILTER (cold) AS n_cold,
       100.0 * count(*) FILTER (cold) / count(*) AS pct_cold, count(DISTINCT item_id) FILTER (cold) AS n_cold_items
FROM test GROUP BY main_category
