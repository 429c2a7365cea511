-- The latest finished run's addresses and verdicts.
-- uses: latest_run_checks
SELECT hostname, port, is_valid, cert_issuer, cert_subject, valid_from, valid_to, days_to_expiry,
    cert_status, issue_category, error_message, alert_type
FROM latest_run_checks
