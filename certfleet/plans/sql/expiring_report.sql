-- The expiring endpoints of the latest finished run.
-- uses: latest_run_checks
SELECT hostname, port, cert_issuer, valid_to, days_to_expiry
FROM latest_run_checks
WHERE cert_status = 'expiring soon'
