-- Shared prefix: the valid review rows (ids and time present, rating 1..5).
WITH valid AS (
  SELECT * FROM reviews
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND rating BETWEEN 1.0 AND 5.0
)
