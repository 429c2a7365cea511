-- The hostnames that shared certificates connect. The smallest name spreads along the links.
-- uses: sightings
WITH RECURSIVE uses AS (
    SELECT DISTINCT lower(hostname) AS hostname, [cert_issuer, serial_number] AS certificate
    FROM sightings WHERE hostname IS NOT NULL
), links AS (
    SELECT DISTINCT a.hostname, b.hostname AS neighbour FROM uses a JOIN uses b USING (certificate)
), heard AS (
    SELECT hostname, min(neighbour) AS name FROM links GROUP BY hostname
    UNION
    SELECT neighbour, name FROM heard JOIN links USING (hostname) WHERE name < neighbour
), members AS (
    SELECT hostname, min(name) AS group_name FROM heard GROUP BY hostname
)
SELECT * FROM members JOIN (
    SELECT group_name, count(DISTINCT hostname) AS group_hostnames,
        count(DISTINCT certificate) AS group_certificates
    FROM members JOIN uses USING (hostname) GROUP BY group_name
) USING (group_name)
