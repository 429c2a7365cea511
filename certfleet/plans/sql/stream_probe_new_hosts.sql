-- The verdict of each upserted host on the recorded network.
-- uses: attempt_verdicts
SELECT DISTINCT change_id, c.endpoint_id, c.hostname, c.port, is_valid, cert_issuer, cert_subject,
    valid_from, valid_to, days_to_expiry, cert_status, issue_category, error_message, alert_type
FROM host_changes c JOIN attempt_verdicts v ON v.endpoint_id = change_id
WHERE origin = 'change' AND decides
