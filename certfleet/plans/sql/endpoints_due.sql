-- Listed endpoints with a reason to be probed now.
-- uses: latest_checks
SELECT * FROM (
    SELECT endpoint_id, h.hostname, h.port,
        CASE
            WHEN check_no IS NULL THEN 'never_checked'
            WHEN NOT is_valid THEN 'failed'
            WHEN not_after_s < epoch(TIMESTAMP '2024-02-01 12:00:00') + 31 * 86400 THEN 'expiring'
            WHEN observed_at < TIMESTAMPTZ '2024-01-25 12:00:00+00' THEN 'stale'
        END AS reason,
        observed_at AS last_checked_at
    FROM host_list h LEFT JOIN latest_checks USING (endpoint_id)
)
WHERE reason IS NOT NULL
