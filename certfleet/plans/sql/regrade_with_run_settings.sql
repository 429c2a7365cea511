-- Each run's checks by status under its own threshold.
-- uses: checks
WITH settings AS (
    SELECT run_id, try_cast(settings_json AS JSON) AS doc,
        json_type(doc, '$.expiry_threshold') AS given_type,
        CASE
            WHEN settings_json IS NULL THEN 'missing'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN given_type IS NULL THEN 'default'
            WHEN given_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'given'
            ELSE 'not_numeric'
        END AS settings_status,
        CASE settings_status
            WHEN 'default' THEN 30
            WHEN 'given' THEN try_cast(doc ->> 'expiry_threshold' AS DOUBLE)
        END AS expiry_threshold
    FROM probe_runs
), counted AS (
    SELECT run_id,
        count(*) FILTER (days_to_expiry >= 0 AND days_to_expiry > expiry_threshold) AS valid,
        count(*) FILTER (days_to_expiry BETWEEN 0 AND expiry_threshold) AS expiring_soon,
        count(*) FILTER (cert_status = 'expired') AS expired,
        count(*) FILTER (cert_status = 'invalid') AS invalid
    FROM settings LEFT JOIN checks USING (run_id)
    WHERE expiry_threshold IS NOT NULL
    GROUP BY run_id
)
SELECT * EXCLUDE (doc, given_type) FROM settings LEFT JOIN counted USING (run_id)
