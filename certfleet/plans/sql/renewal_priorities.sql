-- The hundred expiring or expired certificates with the most endpoints.
-- uses: latest_run_checks
SELECT row_number() OVER (ORDER BY endpoints DESC, least_days, cert_issuer, serial_number)::INT
    AS priority, *
FROM (
    SELECT cert_issuer, serial_number, count(*) AS endpoints, count(DISTINCT team) AS teams,
        min(days_to_expiry) AS least_days
    FROM latest_run_checks LEFT JOIN host_list USING (endpoint_id)
    WHERE is_valid AND serial_number IS NOT NULL AND cert_status <> 'valid'
    GROUP BY cert_issuer, serial_number
)
QUALIFY priority <= 100
