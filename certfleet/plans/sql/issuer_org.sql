-- The issuer of each attempt without an error.
-- uses: certificate_names
SELECT attempt_id, cert_issuer FROM certificate_names
