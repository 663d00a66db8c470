-- Shared prefix: valid rows and both dense dictionaries (count desc, id asc).
{valid},
users AS (SELECT user_id AS id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS idx
          FROM valid GROUP BY user_id),
items AS (SELECT item_id AS id, (row_number() OVER (ORDER BY count(*) DESC, item_id) - 1)::INTEGER AS idx
          FROM valid GROUP BY item_id),
indexed AS (SELECT v.user_id, v.item_id, v.rating, v.ts, u.idx AS user_idx, i.idx AS item_idx
            FROM valid v JOIN users u ON v.user_id = u.id JOIN items i ON v.item_id = i.id)
