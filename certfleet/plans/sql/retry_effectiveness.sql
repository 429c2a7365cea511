-- What became of the checks whose first attempt failed, by reason.
-- uses: logged_attempts
WITH firsts AS (
    SELECT * FROM logged_attempts
    QUALIFY sequence_no = min(sequence_no) OVER (PARTITION BY run_id, endpoint_id)
), followed AS (
    SELECT f.reason, count(r.attempt_id) > 0 AS was_retried, bool_or(r.is_valid) AS did_recover,
        sum(coalesce(r.elapsed_ms, 0)) AS waited
    FROM firsts f
    LEFT JOIN logged_attempts r
        ON r.run_id = f.run_id AND r.endpoint_id = f.endpoint_id AND r.attempt_id <> f.attempt_id
    WHERE NOT f.is_valid
    GROUP BY f.attempt_id, f.reason
)
SELECT reason, count(*) AS checks, count(*) FILTER (was_retried) AS retried,
    count(*) FILTER (did_recover) AS recovered, recovered / nullif(retried, 0) AS recovery_rate,
    sum(waited)::BIGINT AS retry_ms
FROM followed
GROUP BY reason
