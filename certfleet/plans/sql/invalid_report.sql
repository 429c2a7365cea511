-- The invalid endpoints of the latest finished run.
-- uses: latest_run_checks
SELECT hostname, port, error_message FROM latest_run_checks WHERE cert_status = 'invalid'
