-- The unrecognised errors by template.
-- uses: logged_attempts
SELECT
    trim(regexp_replace(
        regexp_replace(replace(lower(error), lower(hostname), '<host>'), '[0-9]+', '#', 'g'),
        '[ \t\r\n]+', ' ', 'g'
    ), ' ') AS template,
    count(*) AS attempts, count(DISTINCT endpoint_id) AS endpoints, min(observed_at) AS first_seen,
    max(observed_at) AS last_seen, arg_min(error, attempt_id) AS example
FROM logged_attempts
WHERE error IS NOT NULL AND issue_category = 'UNKNOWN_ERROR'
GROUP BY 1
