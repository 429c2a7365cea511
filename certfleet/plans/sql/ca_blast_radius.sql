-- The checks that reach each authority certificate, and those with no chain that avoids it.
-- uses: latest_run_checks, authority_paths
WITH routes AS (
    SELECT endpoint_id, members, is_chain,
        count(*) FILTER (is_chain) OVER (PARTITION BY endpoint_id) AS chains
    FROM latest_run_checks JOIN authority_paths ON start = issuer
    WHERE is_valid
), reached AS (
    SELECT endpoint_id, ca_id, chains > 0 AND count(*) FILTER (is_chain) = chains AS essential
    FROM (SELECT *, unnest(members) AS ca_id FROM routes)
    GROUP BY endpoint_id, ca_id, chains
)
SELECT ca_id, count(endpoint_id) AS reached_by, count(*) FILTER (essential) AS stranded
FROM ca_certs LEFT JOIN reached USING (ca_id)
GROUP BY ca_id
