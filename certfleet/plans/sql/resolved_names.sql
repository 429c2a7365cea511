-- Where each listed or logged hostname leads.
WITH RECURSIVE records AS (
    SELECT regexp_replace(lower(dns_name), '\.\z', '') AS name, record_type, points_to
    FROM dns_records WHERE points_to IS NOT NULL
), aliases AS (
    SELECT name, min(regexp_replace(lower(points_to), '\.\z', '')) AS target
    FROM records WHERE record_type = 'CNAME' GROUP BY name
), starts AS (
    SELECT DISTINCT regexp_replace(lower(hostname), '\.\z', '') AS hostname
    FROM (SELECT hostname FROM host_list UNION SELECT hostname FROM probe_attempts)
    WHERE hostname IS NOT NULL
), walks AS (
    SELECT hostname, hostname AS name, []::VARCHAR[] AS passed FROM starts
    UNION ALL
    SELECT hostname, target, list_append(passed, name)
    FROM walks JOIN aliases USING (name) WHERE NOT list_contains(passed, name)
), endings AS (
    SELECT hostname, w.name AS final_name, len(passed)::INT AS hops,
        count(DISTINCT points_to) AS addresses, min(points_to) AS first_address
    FROM walks w
    ANTI JOIN aliases USING (name)
    LEFT JOIN records r ON r.name = w.name AND record_type IN ('A', 'AAAA')
    GROUP BY ALL
)
SELECT hostname,
    CASE
        WHEN final_name IS NULL THEN 'loop'
        WHEN addresses > 0 THEN 'resolved'
        WHEN hops > 0 THEN 'dangling'
        ELSE 'unknown'
    END AS outcome,
    final_name, hops, addresses, first_address
FROM starts LEFT JOIN endings USING (hostname)
