-- The verdict of each logged check.
-- uses: checks
SELECT run_id, endpoint_id, hostname, port, observed_at, is_valid, cert_issuer, cert_subject,
    valid_from, valid_to, days_to_expiry, cert_status, issue_category, error_message, alert_type
FROM checks
