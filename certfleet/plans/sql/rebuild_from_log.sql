-- The report of each day's last finished run, under a threshold of 14 days.
-- uses: checks, finished_runs
WITH days AS (
    SELECT run_id, timezone('UTC', started_at)::DATE AS report_date,
        strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS run_date
    FROM finished_runs
    QUALIFY recency = min(recency) OVER (PARTITION BY report_date)
)
SELECT report_date, run_date, section_no, title, hostname, port,
    if(section_no < 3, cert_issuer, NULL) AS cert_issuer,
    if(section_no < 3, valid_to, NULL) AS valid_to,
    if(section_no = 2, days_to_expiry, NULL) AS days_to_expiry,
    if(section_no = 3, error_message, NULL) AS error_message
FROM checks
JOIN days USING (run_id)
JOIN (VALUES
    ('expired', 1, 'Expired Certificates'),
    ('expiring soon', 2, 'Expiring Soon Certificates'),
    ('invalid', 3, 'Invalid Certificates')
) sections(cert_status, section_no, title) USING (cert_status)
WHERE section_no <> 2 OR checks.days_to_expiry <= 14
