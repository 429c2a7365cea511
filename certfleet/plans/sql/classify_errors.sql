-- The category, reason and status of each failed attempt.
-- uses: logged_attempts
SELECT attempt_id, issue_category, reason, cert_status FROM logged_attempts WHERE NOT is_valid
