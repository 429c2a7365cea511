-- The authority certificates that are valid now.
-- uses: certificate_dates
SELECT ca_id, subject, issuer, in_trust_store, e.seconds AS not_after_s
FROM ca_certs
JOIN certificate_dates b ON b.text = not_before
JOIN certificate_dates e ON e.text = not_after
WHERE epoch(TIMESTAMP '2024-02-01 12:00:00') BETWEEN b.seconds AND e.seconds
