-- Each distinct attempt, logged or recorded, with its verdict and whether it decides its check.
-- uses: certificate_dates, well_formed_hostnames, recorded_attempts
WITH attempts AS (
    SELECT DISTINCT 'log' AS origin, * FROM probe_attempts
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2024-02-01 12:00:00+00' AS observed_at FROM recorded_attempts
), explained AS (
    SELECT a.*, b.day AS first_day, e.day AS last_day, e.seconds AS not_after_s,
        error IS NULL AND b.text IS NOT NULL AND e.text IS NOT NULL AS is_valid,
        e.seconds * 1000000 - epoch_us(observed_at) AS micros_left,
        CASE
            WHEN is_valid THEN NULL
            WHEN w.hostname IS NULL THEN 'Invalid Hostname'
            WHEN contains(lower(error), 'name or service not known') THEN 'Nonexistent Domain'
            WHEN regexp_matches(lower(error), 'timed out|refused') THEN 'Unreachable'
            WHEN contains(lower(error), 'certificate has expired') THEN 'Expired'
            WHEN contains(lower(error), 'self signed') THEN 'Self-signed'
            WHEN regexp_matches(lower(error), 'hostname mismatch|doesn''t match')
                THEN 'Wrong Hostname'
            WHEN contains(lower(error), 'certificate verify failed') THEN 'Untrusted Root'
            ELSE 'Fetch Failed'
        END AS reason,
        coalesce([r[1].value FOR r IN issuer IF r[1].key = 'organizationName'][-1], 'N/A')
            AS issuer_name,
        coalesce([r[1].value FOR r IN subject IF r[1].key = 'commonName'][-1], 'N/A')
            AS subject_name
    FROM attempts a
    LEFT JOIN certificate_dates b ON b.text = a.not_before
    LEFT JOIN certificate_dates e ON e.text = a.not_after
    LEFT JOIN well_formed_hostnames w ON w.hostname = a.hostname
)
SELECT *,
    if(is_valid, issuer_name, 'N/A') AS cert_issuer,
    if(is_valid, subject_name, 'N/A') AS cert_subject,
    if(is_valid, first_day, 'N/A') AS valid_from,
    if(is_valid, last_day, 'N/A') AS valid_to,
    if(is_valid, micros_left // 86400000000 - (micros_left % 86400000000 < 0)::INT, NULL)::INT
        AS days_to_expiry,
    CASE
        WHEN reason = 'Expired' THEN 'expired'
        WHEN NOT is_valid THEN 'invalid'
        WHEN micros_left < 0 THEN 'expired'
        WHEN days_to_expiry <= 30 THEN 'expiring soon'
        ELSE 'valid'
    END AS cert_status,
    CASE
        WHEN is_valid THEN 'SSL_CERT_OK'
        WHEN reason IN ('Invalid Hostname', 'Nonexistent Domain') THEN 'DATA_INPUT_ERROR'
        WHEN reason = 'Unreachable' THEN 'NETWORK_ERROR'
        WHEN reason = 'Fetch Failed' THEN 'UNKNOWN_ERROR'
        ELSE 'SSL_CERT_ERROR'
    END AS issue_category,
    if(is_valid, '', coalesce(error, 'unparseable certificate date')) AS error_message,
    if(is_valid, 'NO_ALERT', 'INVALID_ALERT') AS alert_type,
    [attempt, coalesce(attempt_id, 0)] AS sequence_no,
    sequence_no = coalesce(
        min(sequence_no) FILTER (is_valid) OVER one_check, max(sequence_no) OVER one_check
    ) AS decides
FROM explained
WINDOW one_check AS (PARTITION BY origin, run_id, endpoint_id)
