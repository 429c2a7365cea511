-- The successful checks of each run and issuer.
-- uses: checks
SELECT run_id, cert_issuer, count(*) AS endpoints, count(DISTINCT serial_number) AS certificates,
    count(*) FILTER (cert_status = 'expiring soon') AS expiring_soon,
    count(*) FILTER (cert_status = 'expired') AS expired, min(days_to_expiry) AS least_days,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM checks WHERE is_valid
GROUP BY run_id, cert_issuer
