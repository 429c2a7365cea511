-- The three buckets of the latest stored run.
-- uses: expired_certs, expiring_certs, invalid_certs
SELECT 'expired' AS bucket, * FROM expired_certs
UNION ALL SELECT 'expiring', * FROM expiring_certs
UNION ALL SELECT 'invalid', * FROM invalid_certs
