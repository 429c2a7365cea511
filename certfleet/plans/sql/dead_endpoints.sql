-- Listed endpoints whose last five checks or more were input or network errors.
-- uses: checks
WITH signs_of_life AS (
    SELECT endpoint_id, bool_or(is_valid) AS ever_worked,
        max(if(issue_category IN ('DATA_INPUT_ERROR', 'NETWORK_ERROR'), 0, check_no)) AS last_sign
    FROM checks GROUP BY endpoint_id
)
SELECT endpoint_id, h.hostname, h.port, count(*) AS streak_checks, min(observed_at) AS dead_since,
    arg_max(error_message, check_no) AS last_error, ever_worked
FROM host_list h JOIN signs_of_life USING (endpoint_id) JOIN checks USING (endpoint_id)
WHERE check_no > last_sign
GROUP BY ALL
HAVING count(*) >= 5
