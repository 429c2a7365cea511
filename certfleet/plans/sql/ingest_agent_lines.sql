-- The outcome of each agent line, and the fields of those accepted.
WITH objects AS (
    SELECT DISTINCT line_id,
        if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM agent_lines
), misfits AS (
    SELECT line_id FROM objects, json_tree(doc) node
    WHERE node.type <> 'NULL' AND NOT CASE
        WHEN fullkey IN ('$.hostname', '$.error', '$.cert.notBefore', '$.cert.notAfter')
            THEN node.type = 'VARCHAR'
        WHEN fullkey = '$.port'
            THEN node.type LIKE '%BIGINT' AND try_cast(node.value AS INT) IS NOT NULL
        WHEN fullkey = '$.cert' THEN node.type = 'OBJECT'
        WHEN regexp_full_match(fullkey, '\$\.cert\.(issuer|subject)(\[\d+\])?')
            THEN node.type = 'ARRAY'
        WHEN regexp_full_match(fullkey, '\$\.cert\.(issuer|subject)(\[\d+\]){2}')
            THEN json_array_length(node.value) = 2
        WHEN regexp_full_match(fullkey, '\$\.cert\.(issuer|subject)(\[\d+\]){3}')
            THEN node.type = 'VARCHAR'
        ELSE true
    END
), accepted AS (
    SELECT line_id, doc, try_strptime(doc ->> 'observed_at', '%Y-%m-%dT%H:%M:%SZ') AS moment,
        try_cast(doc -> '$.cert.issuer' AS VARCHAR[][][]) AS issuer,
        try_cast(doc -> '$.cert.subject' AS VARCHAR[][][]) AS subject,
        if(json_type(doc, '$.cert') = 'OBJECT', 'N/A', NULL) AS no_name
    FROM objects ANTI JOIN misfits USING (line_id)
    WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = (doc ->> 'observed_at')
)
SELECT line_id, 'accepted' AS outcome, doc ->> 'hostname' AS hostname,
    try_cast(doc ->> 'port' AS INT) AS port, timezone('UTC', moment) AS observed_at,
    doc ->> '$.cert.notBefore' AS not_before, doc ->> '$.cert.notAfter' AS not_after,
    coalesce([r[1][2] FOR r IN issuer IF r[1][1] = 'organizationName'][-1], no_name) AS cert_issuer,
    coalesce([r[1][2] FOR r IN subject IF r[1][1] = 'commonName'][-1], no_name) AS cert_subject,
    doc ->> 'error' AS error
FROM accepted
UNION ALL BY NAME
SELECT line_id, if(doc IS NULL, 'malformed', 'bad_field') AS outcome
FROM objects ANTI JOIN accepted USING (line_id)
