-- The validity bounds of each attempt without an error.
-- uses: certificate_dates
SELECT DISTINCT attempt_id, b.seconds AS not_before_s, e.seconds AS not_after_s,
    b.day AS valid_from, e.day AS valid_to
FROM probe_attempts
LEFT JOIN certificate_dates b ON b.text = not_before
LEFT JOIN certificate_dates e ON e.text = not_after
WHERE error IS NULL
