-- The stretches of each endpoint's expired checks, with the warnings before them.
-- uses: checks
WITH telling AS (
    SELECT endpoint_id, cert_status, observed_at,
        row_number() OVER (PARTITION BY endpoint_id ORDER BY check_no) AS n
    FROM checks WHERE cert_status <> 'invalid'
), incidents AS (
    SELECT endpoint_id, min(n) AS first_n, max(n) AS last_n, min(observed_at) AS started_at
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY endpoint_id ORDER BY n) AS stretch
        FROM telling WHERE cert_status = 'expired'
    )
    GROUP BY endpoint_id, stretch
)
SELECT endpoint_id,
    row_number() OVER (PARTITION BY endpoint_id ORDER BY first_n)::INT AS incident_no, started_at,
    min(observed_at) FILTER (n > last_n) AS fixed_at, last_n - first_n + 1 AS expired_checks,
    first_n - 1 - max(if(n < first_n AND cert_status <> 'expiring soon', n, 0)) AS warnings
FROM incidents JOIN telling USING (endpoint_id)
GROUP BY endpoint_id, first_n, last_n, started_at
