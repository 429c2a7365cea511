-- The well-formed names on the listed endpoints' last known certificates that the list lacks.
-- uses: checks, clean_host_list
WITH last_known AS (
    SELECT * FROM checks SEMI JOIN host_list USING (endpoint_id)
    WHERE is_valid AND serial_number IS NOT NULL
    QUALIFY check_no = max(check_no) OVER (PARTITION BY endpoint_id)
), covered AS (
    SELECT cert_issuer, serial_number, valid_to, observed_at,
        regexp_replace(lower(unnest(alt_names)), '\.\z', '') AS name
    FROM last_known
)
SELECT name AS hostname, count(DISTINCT (cert_issuer, serial_number)) AS certificates,
    min(valid_to) AS earliest_valid_to, max(observed_at) AS last_seen
FROM covered ANTI JOIN clean_host_list ON name = clean_hostname
WHERE length(rtrim(name, chr(10))) <= 253 AND list_bool_and([
    regexp_full_match(label, '[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?')
    FOR label IN string_split(regexp_replace(name, '\n\z', ''), '.')
])
GROUP BY name
