-- Whether each listed name is well-formed.
-- uses: well_formed_hostnames
SELECT endpoint_id, h.hostname, w.hostname IS NOT NULL AS hostname_ok
FROM host_list h LEFT JOIN well_formed_hostnames w ON w.hostname = h.hostname
