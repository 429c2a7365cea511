-- The issuer and subject of each attempt without an error.
-- uses: logged_attempts
SELECT attempt_id, issuer_name AS cert_issuer, subject_name AS cert_subject
FROM logged_attempts
WHERE error IS NULL
