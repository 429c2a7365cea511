-- The attempts and failures in each sliding window.
-- uses: logged_attempts
SELECT to_timestamp((epoch_us(observed_at) // 600000000 - steps_back) * 600) AS window_start,
    count(*) AS attempts,
    count(*) FILTER (issue_category = 'DATA_INPUT_ERROR') AS input_errors,
    count(*) FILTER (issue_category = 'NETWORK_ERROR') AS network_errors,
    count(*) FILTER (issue_category = 'SSL_CERT_ERROR') AS cert_errors,
    count(*) FILTER (issue_category = 'UNKNOWN_ERROR') AS unknown_errors,
    count(*) FILTER (NOT is_valid) / count(*) AS failure_rate
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM logged_attempts)
GROUP BY 1
