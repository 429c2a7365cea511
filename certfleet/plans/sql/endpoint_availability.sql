-- The seconds of each month that each endpoint's checks cover, and how many were healthy.
-- uses: checks
WITH holds AS (
    SELECT endpoint_id, cert_status, date_trunc('second', timezone('UTC', observed_at)) AS since,
        least(
            lead(since) OVER (PARTITION BY endpoint_id ORDER BY check_no),
            since + INTERVAL 7 DAY,
            TIMESTAMP '2024-02-01 12:00:00'
        ) AS till
    FROM checks
), pieces AS (
    SELECT *, date_trunc('month', since) + to_months(unnest([0, 1])) AS month FROM holds
), measured AS (
    SELECT *, datediff('second', greatest(since, month), least(till, month + INTERVAL 1 MONTH)) AS s
    FROM pieces
)
SELECT endpoint_id, month::DATE AS month_start, sum(s)::BIGINT AS covered_s,
    sum(if(cert_status IN ('valid', 'expiring soon'), s, 0))::BIGINT AS healthy_s,
    healthy_s / covered_s AS availability
FROM measured WHERE s > 0
GROUP BY endpoint_id, month
