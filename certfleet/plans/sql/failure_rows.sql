-- The verdicts of failed checks.
-- uses: assess_certificates
SELECT * FROM assess_certificates WHERE NOT is_valid
