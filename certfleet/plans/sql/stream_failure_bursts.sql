-- Each host's bursts of three failures or more.
-- uses: logged_attempts
WITH failures AS (
    SELECT lower(hostname) AS host, endpoint_id, observed_at, epoch_us(observed_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY host ORDER BY micros) > 300000000 AS after_pause
    FROM logged_attempts WHERE NOT is_valid AND hostname IS NOT NULL
)
SELECT host AS hostname, min(observed_at) AS started_at, max(observed_at) AS last_at,
    count(*) AS failures, count(DISTINCT endpoint_id) AS endpoints
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY micros) AS burst
    FROM failures
)
GROUP BY host, burst
HAVING count(*) >= 3
