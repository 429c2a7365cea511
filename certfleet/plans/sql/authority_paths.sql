-- Every sequence of distinct usable authorities in which each is the issuer of the one before.
-- uses: usable_authorities
WITH RECURSIVE paths AS (
    SELECT subject AS start, issuer AS next, [ca_id] AS members, not_after_s AS lasts_until_s,
        in_trust_store AS is_chain
    FROM usable_authorities
    UNION ALL
    SELECT start, issuer, list_append(members, ca_id), least(lasts_until_s, not_after_s),
        in_trust_store
    FROM paths JOIN usable_authorities ON subject = next
    WHERE NOT list_contains(members, ca_id)
)
SELECT * FROM paths
