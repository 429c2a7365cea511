-- Every well-formed hostname in the tables.
WITH names AS (
    SELECT hostname FROM host_list
    UNION SELECT hostname FROM probe_attempts
    UNION SELECT hostname FROM host_changes
)
SELECT hostname
FROM (SELECT hostname, regexp_replace(hostname, '\n\z', '') AS name FROM names)
WHERE length(name) BETWEEN 1 AND 253
    AND list_bool_and([
        regexp_full_match(label, '[A-Za-z0-9-]{1,63}') AND label[1] <> '-' AND label[-1] <> '-'
        FOR label IN string_split(name, '.')
    ])
