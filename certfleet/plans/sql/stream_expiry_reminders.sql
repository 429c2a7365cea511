-- The earliest attempt to see each certificate at each stage.
-- uses: logged_attempts
SELECT cert_issuer, serial_number, stage_days, attempt_id, observed_at, days_to_expiry
FROM (SELECT *, unnest([30, 14, 7, 1]) AS stage_days FROM logged_attempts)
WHERE is_valid AND serial_number IS NOT NULL AND days_to_expiry <= stage_days
QUALIFY row_number() OVER (
    PARTITION BY cert_issuer, serial_number, stage_days ORDER BY observed_at, attempt_id
) = 1
