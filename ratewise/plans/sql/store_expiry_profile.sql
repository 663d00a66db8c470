SELECT CAST(expires_at AT TIME ZONE 'UTC' AS DATE) AS expiry_date,
       CASE WHEN key = 'recs:cold_start' THEN 'popular' ELSE 'personal' END AS kind,
       count(*) AS n_records
FROM cache_entries
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2023-10-01 00:00:00+00'
GROUP BY 1, 2
