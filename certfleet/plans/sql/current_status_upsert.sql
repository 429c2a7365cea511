-- Each endpoint's latest verdict and latest success.
-- uses: checks
SELECT endpoint_id, run_id, observed_at, hostname, port, cert_status, issue_category, valid_to,
    error_message, max(observed_at) FILTER (is_valid) OVER endpoint AS last_success_at
FROM checks
WINDOW endpoint AS (PARTITION BY endpoint_id)
QUALIFY check_no = max(check_no) OVER endpoint
