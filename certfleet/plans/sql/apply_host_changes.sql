-- The host list after its pending changes.
WITH deciding AS (
    SELECT *, lower(trim(change_type, ' ')) AS kind FROM host_changes
    WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY endpoint_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT endpoint_id, hostname, port, team, environment, changed_at
FROM deciding WHERE kind = 'upsert'
UNION ALL
SELECT endpoint_id, hostname, port, team, environment, NULL
FROM host_list ANTI JOIN deciding USING (endpoint_id)
