-- Each sighted certificate.
-- uses: sightings
SELECT cert_issuer, serial_number, arg_max(cert_subject, check_no) AS cert_subject,
    arg_max(valid_from, check_no) AS valid_from, arg_max(valid_to, check_no) AS valid_to,
    min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS sightings,
    count(DISTINCT endpoint_id) AS endpoints, count(DISTINCT lower(hostname)) AS hostnames
FROM sightings
GROUP BY cert_issuer, serial_number
