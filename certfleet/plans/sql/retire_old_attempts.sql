-- Why each check stays in the log or leaves it, and where its attempts are afterwards.
-- uses: checks, logged_attempts
WITH extents AS (
    SELECT run_id, endpoint_id, count(*) AS attempts, max(observed_at) AS last_at
    FROM logged_attempts GROUP BY ALL
), fates AS (
    SELECT run_id, endpoint_id, attempts,
        CASE
            WHEN last_at >= TIMESTAMPTZ '2024-01-02 12:00:00+00' THEN 'recent'
            WHEN check_no = max(check_no) OVER endpoint THEN 'latest'
            WHEN check_no = max(check_no) FILTER (is_valid) OVER endpoint THEN 'last_success'
            WHEN [cert_status, issue_category] IS DISTINCT FROM
                lag([cert_status, issue_category]) OVER (PARTITION BY endpoint_id ORDER BY check_no)
                THEN 'period_start'
            ELSE 'archived'
        END AS outcome
    FROM checks JOIN extents USING (run_id, endpoint_id)
    WINDOW endpoint AS (PARTITION BY endpoint_id)
)
SELECT run_id, endpoint_id, outcome,
    if(outcome = 'archived', 0, attempts) AS kept_attempts,
    if(outcome = 'archived', attempts, 0) AS archived_attempts
FROM fates
