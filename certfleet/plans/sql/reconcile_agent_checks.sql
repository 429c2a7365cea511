-- Each accepted agent line beside the nearest central check of its address, within 72 hours.
-- uses: checks, ingest_agent_lines
WITH dated AS (
    SELECT *, [
        epoch(try_strptime(trim(regexp_replace(text[:-4], ' +', ' ', 'g')), '%b %d %H:%M:%S %Y'))
        FOR text IN [not_before, not_after]
        IF regexp_full_match(text, '(?i)[a-z]{3} +\d\d? +\d\d?:\d\d?:\d\d? +\d{4} +(gmt|utc)')
            AND NOT contains(text, ' 0000 ')
    ] AS bounds, regexp_replace(hostname, '\n\z', '') AS name
    FROM ingest_agent_lines JOIN (SELECT DISTINCT line_id, agent FROM agent_lines) USING (line_id)
    WHERE outcome = 'accepted'
), lines AS (
    SELECT *, error IS NULL AND list_count(bounds) = 2 AS is_valid,
        CASE
            WHEN is_valid AND bounds[2] < epoch(observed_at) THEN 'expired'
            WHEN is_valid AND bounds[2] < epoch(observed_at) + 31 * 86400 THEN 'expiring soon'
            WHEN is_valid THEN 'valid'
            WHEN contains(lower(error), 'certificate has expired')
                AND NOT regexp_matches(lower(error), 'name or service not known|timed out|refused')
                AND length(name) <= 253
                AND regexp_full_match(
                    name || '.', '([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+'
                ) THEN 'expired'
            ELSE 'invalid'
        END AS agent_status
    FROM dated
)
SELECT line_id, agent, l.hostname, l.port, l.observed_at, agent_status, run_id, endpoint_id,
    c.cert_status AS central_status,
    CASE
        WHEN run_id IS NULL THEN 'unmatched'
        WHEN NOT l.is_valid AND NOT c.is_valid THEN 'both_failed'
        WHEN NOT l.is_valid THEN 'agent_failed'
        WHEN NOT c.is_valid THEN 'central_failed'
        WHEN l.cert_issuer <> c.cert_issuer OR l.cert_subject <> c.cert_subject
            OR bounds[1] <> b.seconds OR bounds[2] <> not_after_s THEN 'other_certificate'
        ELSE 'same_certificate'
    END AS outcome
FROM lines l
LEFT JOIN checks c ON lower(c.hostname) = lower(l.hostname) AND c.port = l.port
    AND abs(epoch_us(c.observed_at) - epoch_us(l.observed_at)) <= 72 * 3600000000
LEFT JOIN certificate_dates b ON b.text = c.not_before
QUALIFY row_number() OVER (
    PARTITION BY line_id ORDER BY abs(epoch_us(c.observed_at) - epoch_us(l.observed_at)), check_no
) = 1
