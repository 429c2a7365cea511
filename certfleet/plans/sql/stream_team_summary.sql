-- Each team's endpoints by the status of their latest check.
-- uses: latest_checks
SELECT coalesce(nullif(lower(trim(h.team, ' ')), ''), 'unassigned') AS team,
    count(*) FILTER (cert_status = 'valid') AS valid,
    count(*) FILTER (cert_status = 'expiring soon') AS expiring_soon,
    count(*) FILTER (cert_status = 'expired') AS expired,
    count(*) FILTER (cert_status = 'invalid') AS invalid,
    max(observed_at) AS updated_at
FROM latest_checks LEFT JOIN host_list h USING (endpoint_id)
GROUP BY 1
