-- Each sighting of another certificate than the endpoint's previous one.
-- uses: sightings
SELECT n.endpoint_id, n.run_id, n.observed_at, o.cert_issuer AS old_issuer,
    o.serial_number AS old_serial, n.cert_issuer AS new_issuer, n.serial_number AS new_serial,
    floor((o.not_after_s - (epoch_us(n.observed_at) + 999999) // 1000000) / 86400)::INT
        AS lead_days,
    floor((n.not_after_s - o.not_after_s) / 86400)::INT AS extension_days
FROM sightings n ASOF JOIN sightings o ON o.endpoint_id = n.endpoint_id AND o.check_no < n.check_no
WHERE n.cert_issuer <> o.cert_issuer OR n.serial_number <> o.serial_number
