-- Per UTC day: the log's rows, attempts, late attempts and repeated probes.
SELECT timezone('UTC', observed_at)::DATE AS observed_date, count(*) AS raw_rows,
    count(DISTINCT attempt_id) AS attempts,
    count(DISTINCT attempt_id)
        FILTER (timezone('UTC', logged_at)::DATE > timezone('UTC', observed_at)::DATE)
        AS late_attempts,
    attempts - count(DISTINCT (run_id, endpoint_id, attempt)) AS repeated_probes
FROM probe_attempts
GROUP BY 1
