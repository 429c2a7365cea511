-- Each team's ten most urgent findings.
-- uses: latest_run_checks
WITH findings AS (
    SELECT c.*, coalesce(nullif(lower(trim(h.team, ' ')), ''), 'unassigned') AS team
    FROM latest_run_checks c LEFT JOIN host_list h USING (endpoint_id)
    WHERE cert_status <> 'valid'
)
SELECT team,
    row_number() OVER (
        PARTITION BY team
        ORDER BY list_position(['expired', 'expiring soon', 'invalid'], cert_status),
            days_to_expiry NULLS FIRST, endpoint_id
    )::INT AS urgency_rank,
    endpoint_id, hostname, port, cert_status, days_to_expiry,
    count(*) OVER (PARTITION BY team) AS team_findings
FROM findings
QUALIFY urgency_rank <= 10
