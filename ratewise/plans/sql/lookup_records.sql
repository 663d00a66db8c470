{store},
hits AS (SELECT q.request_id, p.l FROM requests q JOIN parsed p ON p.key = 'recs:als:' || q.user_id
         WHERE p.l IS NOT NULL AND (p.expires_at IS NULL OR p.expires_at > q.requested_at))
SELECT q.request_id, q.user_id, h.request_id IS NOT NULL AS hit,
       CASE WHEN h.request_id IS NOT NULL THEN list_transform(h.l, lambda e: {'item_id': e.asin, 'score': e.score}) END AS items
FROM requests q LEFT JOIN hits h ON h.request_id = q.request_id
