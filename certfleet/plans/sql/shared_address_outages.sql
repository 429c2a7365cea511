-- Per run, the addresses with at least five checks, half of them unreachable.
-- uses: checks, resolved_names
WITH placed AS (
    SELECT run_id, first_address AS address, n.hostname, observed_at,
        issue_category = 'NETWORK_ERROR' AS down
    FROM checks c
    JOIN resolved_names n ON n.hostname = regexp_replace(lower(c.hostname), '\.\z', '')
    WHERE first_address IS NOT NULL
)
SELECT run_id, address, count(*) AS checks, count(*) FILTER (down) AS unreachable,
    count(DISTINCT hostname) FILTER (down) AS hostnames,
    min(observed_at) FILTER (down) AS first_failure_at,
    max(observed_at) FILTER (down) AS last_failure_at
FROM placed
GROUP BY run_id, address
HAVING count(*) >= 5 AND 2 * unreachable >= count(*)
