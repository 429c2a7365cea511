-- The attempts that the recorded network yields for the host list and for upserted hosts.
-- uses: certificate_dates
WITH targets AS (
    SELECT 'list' AS origin, endpoint_id, hostname, port FROM host_list
    UNION
    SELECT 'change', change_id, hostname, port FROM host_changes
    WHERE lower(trim(change_type, ' ')) = 'upsert'
), tries AS (
    SELECT *, unnest([1, 2]) AS attempt FROM targets
), answered AS (
    SELECT DISTINCT t.*,
        CASE WHEN delay_ms <= 5000 THEN not_before END AS not_before,
        CASE WHEN delay_ms <= 5000 THEN not_after END AS not_after,
        CASE WHEN delay_ms <= 5000 THEN issuer END AS issuer,
        CASE WHEN delay_ms <= 5000 THEN subject END AS subject,
        CASE
            WHEN t.hostname IS NULL THEN 'missing hostname'
            WHEN delay_ms IS NULL THEN 'Name or service not known'
            WHEN delay_ms > 5000 THEN 'timed out'
            ELSE error
        END AS error
    FROM tries t LEFT JOIN endpoint_replies USING (hostname, port, attempt)
)
SELECT * FROM answered a
WHERE attempt = 1 OR NOT EXISTS (
    SELECT 1 FROM answered f
    WHERE f.origin = a.origin AND f.endpoint_id = a.endpoint_id AND f.attempt = 1
        AND f.error IS NULL
        AND f.not_before IN (SELECT text FROM certificate_dates)
        AND f.not_after IN (SELECT text FROM certificate_dates)
)
