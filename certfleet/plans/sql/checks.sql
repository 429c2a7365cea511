-- The deciding attempt of each logged check. check_no puts all checks in order.
-- uses: logged_attempts
SELECT *, row_number() OVER (ORDER BY observed_at, attempt_id) AS check_no
FROM logged_attempts
WHERE decides
