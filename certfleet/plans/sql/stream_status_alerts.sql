-- Each change of an endpoint's status.
-- uses: checks
SELECT *,
    CASE
        WHEN new_status = 'valid' THEN 'cleared'
        WHEN old_status IS NULL OR old_status = 'valid' THEN 'raised'
        ELSE 'changed'
    END AS alert
FROM (
    SELECT endpoint_id, run_id, observed_at,
        lag(cert_status) OVER (PARTITION BY endpoint_id ORDER BY check_no) AS old_status,
        cert_status AS new_status
    FROM checks
)
WHERE new_status <> old_status OR old_status IS NULL AND new_status <> 'valid'
