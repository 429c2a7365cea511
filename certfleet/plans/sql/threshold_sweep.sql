-- Each run's checks by status under each candidate threshold.
-- uses: checks
SELECT run_id, expiry_threshold,
    count(*) FILTER (days_to_expiry > expiry_threshold) AS valid,
    count(*) FILTER (days_to_expiry BETWEEN 0 AND expiry_threshold) AS expiring_soon,
    count(*) FILTER (cert_status = 'expired') AS expired,
    count(*) FILTER (cert_status = 'invalid') AS invalid
FROM (SELECT *, unnest([0, 7, 14, 30, 60, 90]) AS expiry_threshold FROM checks)
GROUP BY run_id, expiry_threshold
