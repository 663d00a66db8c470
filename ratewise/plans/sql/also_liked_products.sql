{valid},
liked AS (SELECT DISTINCT user_id, item_id FROM valid WHERE rating >= 4.0),
sizes AS (SELECT item_id, count(*) AS n FROM liked GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_common
          FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (SELECT p.*, n_common / (s.n + o.n - n_common) AS similarity
           FROM pairs p JOIN sizes s ON p.item_id = s.item_id JOIN sizes o ON p.similar_item_id = o.item_id)
SELECT item_id, CAST(row_number() OVER best AS INTEGER) AS rank, similar_item_id, n_common, similarity
FROM scored WINDOW best AS (PARTITION BY item_id ORDER BY similarity DESC, n_common DESC, similar_item_id) QUALIFY rank <= 10
