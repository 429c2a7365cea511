-- The checks of each finished run by status and category.
-- uses: checks, finished_runs
WITH counted AS (
    SELECT run_id, recency, count(check_no) AS checks,
        count(*) FILTER (cert_status = 'valid') AS valid,
        count(*) FILTER (cert_status = 'expiring soon') AS expiring_soon,
        count(*) FILTER (cert_status = 'expired') AS expired,
        count(*) FILTER (cert_status = 'invalid') AS invalid,
        count(*) FILTER (issue_category = 'DATA_INPUT_ERROR') AS input_errors,
        count(*) FILTER (issue_category = 'NETWORK_ERROR') AS network_errors,
        count(*) FILTER (issue_category = 'SSL_CERT_ERROR') AS cert_errors,
        count(*) FILTER (issue_category = 'UNKNOWN_ERROR') AS unknown_errors,
        count(*) FILTER (cert_status <> 'valid') AS findings
    FROM finished_runs LEFT JOIN checks USING (run_id)
    GROUP BY run_id, recency
)
SELECT * EXCLUDE (recency, findings), findings / nullif(checks, 0) AS finding_rate,
    findings - lead(findings) OVER (ORDER BY recency) AS findings_change
FROM counted
