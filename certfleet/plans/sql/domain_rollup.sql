-- The latest finished run's checks under each domain.
-- uses: latest_run_checks, well_formed_hostnames
WITH labelled AS (
    SELECT *, string_split(lower(rtrim(hostname, chr(10))), '.') AS labels
    FROM latest_run_checks SEMI JOIN well_formed_hostnames USING (hostname)
), counted AS (
    SELECT '(all)' AS domain_name, 0 AS depth, cert_status, days_to_expiry FROM latest_run_checks
    UNION ALL
    SELECT '(malformed)', 0, cert_status, days_to_expiry
    FROM latest_run_checks ANTI JOIN well_formed_hostnames USING (hostname)
    UNION ALL
    SELECT array_to_string(labels[-depth:], '.'), depth::INT, cert_status, days_to_expiry
    FROM (SELECT *, unnest(range(1, len(labels))) AS depth FROM labelled)
)
SELECT domain_name, depth, count(*) AS endpoints,
    count(*) FILTER (cert_status = 'valid') AS valid,
    count(*) FILTER (cert_status = 'expiring soon') AS expiring_soon,
    count(*) FILTER (cert_status = 'expired') AS expired,
    count(*) FILTER (cert_status = 'invalid') AS invalid,
    min(days_to_expiry) AS least_days
FROM counted
GROUP BY ALL
