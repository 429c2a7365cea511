-- The results table of a run over the recorded network.
-- uses: attempt_verdicts
SELECT hostname, port, is_valid, cert_issuer, cert_subject, valid_from, valid_to, days_to_expiry,
    cert_status, issue_category, error_message, alert_type, '2024-02-01 12:00:00' AS run_date
FROM attempt_verdicts
WHERE origin = 'list' AND decides
