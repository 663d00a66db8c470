{dictionaries}
SELECT u.idx AS user_idx, i.idx AS item_idx
FROM (SELECT DISTINCT user_id FROM requests) q JOIN users u ON q.user_id = u.id CROSS JOIN items i
