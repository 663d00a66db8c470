{valid}
SELECT request_id, user_id, user_id IN (SELECT user_id FROM valid) AND user_id IS NOT NULL AS known FROM requests
