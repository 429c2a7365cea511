-- Each expired check with the last success at its address.
-- uses: checks
SELECT run_id, endpoint_id, hostname, port, cert_issuer AS known_issuer,
    valid_to AS known_valid_to, observed_at AS known_at
FROM checks WHERE cert_status = 'expired' AND is_valid
UNION ALL
SELECT c.run_id, c.endpoint_id, c.hostname, c.port, s.cert_issuer, s.valid_to, s.observed_at
FROM (SELECT * FROM checks WHERE cert_status = 'expired' AND NOT is_valid) c
ASOF LEFT JOIN (SELECT * FROM checks WHERE is_valid) s
    ON s.hostname = c.hostname AND s.port = c.port AND s.check_no < c.check_no
