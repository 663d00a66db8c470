WITH o AS (
  SELECT CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN item_id IS NULL THEN 'null_item_id'
              WHEN ts IS NULL THEN 'null_ts' WHEN rating IS NULL THEN 'null_rating'
              WHEN rating < 1.0 OR rating > 5.0 THEN 'rating_out_of_range' ELSE 'valid' END AS outcome
  FROM reviews),
names AS (SELECT unnest(['null_user_id', 'null_item_id', 'null_ts', 'null_rating', 'rating_out_of_range', 'valid']) AS outcome)
SELECT names.outcome, count(o.outcome) AS n_rows,
       100.0 * count(o.outcome) / (SELECT count(*) FROM reviews) AS pct_rows
FROM names LEFT JOIN o ON names.outcome = o.outcome GROUP BY names.outcome
