-- Stored results with real types, and what is wrong with each.
-- uses: normalize_status
WITH parsed AS (
    SELECT *,
        if(valid_from ~ '\d{4}-\d\d-\d\d', try_cast(valid_from AS DATE), NULL) AS from_date,
        if(valid_to ~ '\d{4}-\d\d-\d\d', try_cast(valid_to AS DATE), NULL) AS to_date,
        if(run_date ~ '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d',
            timezone('UTC', try_strptime(run_date, '%Y-%m-%d %H:%M:%S')), NULL) AS run_at
    FROM result_archive
)
SELECT hostname, port, is_valid, nullif(cert_issuer, 'N/A') AS cert_issuer,
    nullif(cert_subject, 'N/A') AS cert_subject, from_date AS valid_from, to_date AS valid_to,
    days_to_expiry, s.cert_status, issue_category, nullif(error_message, '') AS error_message,
    alert_type, run_at,
    CASE
        WHEN run_at IS NULL THEN 'bad_run_date'
        WHEN p.valid_from <> 'N/A' AND from_date IS NULL OR p.valid_to <> 'N/A' AND to_date IS NULL
            THEN 'bad_date'
        WHEN coalesce(issue_category, '') NOT IN (
            'SSL_CERT_OK', 'DATA_INPUT_ERROR', 'NETWORK_ERROR', 'SSL_CERT_ERROR', 'UNKNOWN_ERROR'
        ) THEN 'bad_category'
        WHEN is_valid IS NULL OR is_valid <> (issue_category = 'SSL_CERT_OK') THEN 'contradiction'
    END AS problem
FROM parsed p JOIN normalize_status s ON s.stored_status IS NOT DISTINCT FROM p.cert_status
