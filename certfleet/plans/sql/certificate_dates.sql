-- Every readable certificate date in the tables, with its Unix time and its UTC date.
WITH texts AS (
    SELECT unnest([not_before, not_after]) AS text FROM probe_attempts
    UNION SELECT unnest([not_before, not_after]) FROM endpoint_replies
    UNION SELECT unnest([not_before, not_after]) FROM ca_certs
), parsed AS (
    SELECT text,
        try_strptime(trim(regexp_replace(text[:-4], ' +', ' ', 'g')), '%b %d %H:%M:%S %Y') AS moment
    FROM texts
    WHERE regexp_full_match(text, '(?i)[a-z]{3} +\d\d? +\d\d?:\d\d?:\d\d? +\d{4} +(gmt|utc)')
)
SELECT text, epoch(moment)::BIGINT AS seconds, strftime(moment, '%Y-%m-%d') AS day
FROM parsed
WHERE year(moment) >= 1
