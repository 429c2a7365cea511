-- The verdicts of successful checks.
-- uses: assess_certificates
SELECT * FROM assess_certificates WHERE is_valid
