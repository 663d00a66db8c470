{dictionaries}
SELECT 'user' AS side, count(*) AS size, max(idx) AS max_idx FROM users
UNION ALL SELECT 'item', count(*), max(idx) FROM items
