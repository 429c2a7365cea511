-- The deciding attempt of each check, and how many attempts there were.
-- uses: logged_attempts
SELECT run_id, endpoint_id, attempt_id, attempt, is_valid AS ok,
    if(is_valid, NULL, error_message) AS error,
    count(*) OVER (PARTITION BY run_id, endpoint_id) AS attempts
FROM logged_attempts
QUALIFY decides
