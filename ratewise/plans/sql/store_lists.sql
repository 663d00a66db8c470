-- Shared prefix: stored records with their list parsed (null when unreadable).
WITH parsed AS (
  SELECT key, value, written_at, expires_at,
         CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY'
              THEN from_json(value, '[{"asin": "VARCHAR", "score": "DOUBLE"}]') END AS l
  FROM cache_entries)
