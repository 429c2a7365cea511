-- The healthy certificates that cover each endpoint in need of one.
-- uses: latest_run_checks
WITH needs AS (
    SELECT endpoint_id, hostname,
        unnest([lower(hostname), regexp_replace(lower(hostname), '^[^.]+\.', '*.')]) AS name
    FROM latest_run_checks
    WHERE cert_status IN ('expired', 'expiring soon') OR reason = 'Wrong Hostname'
), offers AS (
    SELECT DISTINCT cert_issuer, serial_number, not_after_s, valid_to,
        lower(unnest(alt_names)) AS name
    FROM latest_run_checks WHERE cert_status = 'valid' AND serial_number IS NOT NULL
)
SELECT endpoint_id, hostname,
    count(DISTINCT (cert_issuer, serial_number)) FILTER (serial_number IS NOT NULL) AS candidates,
    first(cert_issuer ORDER BY not_after_s DESC, cert_issuer, serial_number) AS best_issuer,
    first(serial_number ORDER BY not_after_s DESC, cert_issuer, serial_number) AS best_serial,
    max(valid_to) AS best_valid_to
FROM needs LEFT JOIN offers USING (name)
GROUP BY endpoint_id, hostname
