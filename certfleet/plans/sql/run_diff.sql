-- The endpoints that differ between the last two finished runs.
-- uses: checks, finished_runs
WITH dated AS (SELECT * FROM checks JOIN finished_runs USING (run_id))
SELECT endpoint_id, if(n.run_id IS NULL, o.hostname, n.hostname) AS hostname,
    if(n.run_id IS NULL, o.port, n.port) AS port,
    CASE
        WHEN o.run_id IS NULL THEN 'added'
        WHEN n.run_id IS NULL THEN 'dropped'
        WHEN o.cert_status = 'valid' THEN 'new_finding'
        WHEN n.cert_status = 'valid' THEN 'resolved'
        ELSE 'changed'
    END AS change_kind,
    o.cert_status AS old_status, o.issue_category AS old_category,
    n.cert_status AS new_status, n.issue_category AS new_category
FROM (SELECT * FROM dated WHERE recency = 2) o
FULL JOIN (SELECT * FROM dated WHERE recency = 1) n USING (endpoint_id)
WHERE old_status IS DISTINCT FROM new_status OR old_category IS DISTINCT FROM new_category
