-- Each listed row's repaired address and outcome.
WITH pieces AS (
    SELECT endpoint_id, port,
        regexp_replace(lower(trim(hostname, E' \t\r\n')), '^https?://', '') AS unwrapped,
        split_part(unwrapped, '/', 1) AS address,
        string_split(address, ':') AS parts,
        len(parts) = 2 AND regexp_full_match(parts[2], '[0-9]{1,5}') AS has_port,
        if(has_port, parts[1], if(hostname IS NULL, NULL, address)) AS name
    FROM host_list
), repaired AS (
    SELECT endpoint_id,
        if(ends_with(name, '.'), left(name, -1), name) AS clean_hostname,
        if(has_port, try_cast(parts[2] AS INT), port) AS clean_port,
        regexp_replace(clean_hostname, '\n\z', '') AS checked
    FROM pieces
), examined AS (
    SELECT *,
        CASE
            WHEN checked IS NULL OR length(checked) > 253 OR NOT list_bool_and([
                regexp_full_match(label, '[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?')
                FOR label IN string_split(checked, '.')
            ]) THEN 'bad_hostname'
            WHEN clean_port IS NULL OR clean_port NOT BETWEEN 1 AND 65535 THEN 'bad_port'
        END AS defect,
        min(endpoint_id) OVER (PARTITION BY clean_hostname, clean_port) AS lowest_id
    FROM repaired
)
SELECT endpoint_id, clean_hostname, clean_port,
    coalesce(defect, if(endpoint_id = lowest_id, 'kept', 'duplicate')) AS outcome,
    if(defect IS NULL, lowest_id, NULL) AS kept_id
FROM examined
