{valid}
SELECT (SELECT count(DISTINCT user_id) FROM valid) AS n_users,
       (SELECT count(DISTINCT item_id) FROM valid) AS n_items,
       (SELECT count(*) FROM cache_entries WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2023-10-01 00:00:00+00') AS n_live_keys,
       (SELECT count(*) FROM cache_entries WHERE NOT (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2023-10-01 00:00:00+00')) AS n_expired_keys,
       EXISTS (SELECT 1 FROM cache_entries WHERE key = 'recs:cold_start'
               AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2023-10-01 00:00:00+00')) AS has_cold_start
