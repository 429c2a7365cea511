-- The days left at each successful attempt.
-- uses: expiry_status
SELECT attempt_id, days_to_expiry FROM expiry_status
