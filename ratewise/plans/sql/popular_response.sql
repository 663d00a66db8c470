{store},
c AS (SELECT l FROM parsed WHERE key = 'recs:cold_start' AND l IS NOT NULL
      AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2023-10-01 00:00:00+00')),
one AS (SELECT (SELECT l FROM c) AS l)
SELECT 'anonymous' AS user_id, CASE WHEN l IS NULL THEN 'unavailable' ELSE 'cold_start' END AS source,
       CASE WHEN l IS NULL THEN [] ELSE list_transform(list_slice(l, 1, 10), lambda e: {'item_id': e.asin, 'score': e.score}) END AS items,
       CASE WHEN l IS NULL THEN 0 ELSE len(list_slice(l, 1, 10)) END::INTEGER AS count
FROM one
