-- The expiries of listed endpoints on each of 90 days.
-- uses: sightings
WITH served AS (
    SELECT valid_to::DATE AS ends, (cert_issuer, serial_number) AS certificate
    FROM sightings SEMI JOIN host_list USING (endpoint_id)
    QUALIFY check_no = max(check_no) OVER (PARTITION BY endpoint_id)
)
SELECT expiry_date, count(*) FILTER (ends = expiry_date) AS endpoints,
    count(DISTINCT certificate) FILTER (ends = expiry_date) AS certificates,
    count(ends) AS endpoints_due
FROM (SELECT DATE '2024-02-01' + day_no::INT AS expiry_date FROM range(90) days(day_no))
LEFT JOIN served ON ends <= expiry_date
GROUP BY expiry_date
