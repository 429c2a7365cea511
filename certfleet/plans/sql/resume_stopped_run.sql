-- The verdicts of the latest stopped run, completed from the recorded network.
-- uses: checks
WITH stopped AS (
    SELECT run_id FROM probe_runs WHERE finished_at IS NULL
    ORDER BY started_at DESC, run_id DESC LIMIT 1
), settled AS (
    SELECT DISTINCT run_id, endpoint_id FROM logged_attempts JOIN stopped USING (run_id)
    WHERE is_valid OR attempt >= 2
), verdicts AS (
    SELECT * FROM checks SEMI JOIN settled USING (run_id, endpoint_id)
    UNION ALL BY NAME
    SELECT * FROM attempt_verdicts ANTI JOIN settled USING (endpoint_id)
    WHERE origin = 'list' AND decides
)
SELECT endpoint_id, h.hostname, h.port, if(v.origin = 'log', 'kept', 'probed') AS origin, is_valid,
    cert_issuer, cert_subject, valid_from, valid_to, days_to_expiry, cert_status, issue_category,
    error_message, alert_type
FROM host_list h JOIN verdicts v USING (endpoint_id)
WHERE EXISTS (SELECT 1 FROM stopped)
