-- The subject of each attempt without an error.
-- uses: certificate_names
SELECT attempt_id, cert_subject FROM certificate_names
