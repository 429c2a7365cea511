-- The days left and the status of each successful attempt.
-- uses: logged_attempts
SELECT attempt_id, days_to_expiry, cert_status FROM logged_attempts WHERE is_valid
