-- Each first attempt with an error, and its retry.
-- uses: logged_attempts
SELECT f.attempt_id, f.run_id, f.endpoint_id, r.attempt_id AS retry_attempt_id,
    CASE r.is_valid WHEN true THEN 'recovered' WHEN false THEN 'failed_again' ELSE 'missing' END
        AS outcome
FROM logged_attempts f
LEFT JOIN logged_attempts r
    ON r.attempt = 2 AND r.run_id = f.run_id AND r.endpoint_id = f.endpoint_id
    AND epoch_us(r.observed_at)
        BETWEEN epoch_us(f.observed_at) AND epoch_us(f.observed_at) + 60000000
WHERE f.attempt = 1 AND f.error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.attempt_id ORDER BY r.observed_at, r.attempt_id) = 1
