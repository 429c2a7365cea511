-- The report lines of every stored run.
-- uses: lower_status
SELECT run_date, 1 AS section_no, 'Expired Certificates' AS title, hostname, port, cert_issuer,
    valid_to
FROM lower_status WHERE cert_status LIKE '%expired%'
UNION ALL BY NAME
SELECT run_date, 2 AS section_no, 'Expiring Soon Certificates' AS title, hostname, port,
    cert_issuer, valid_to, days_to_expiry
FROM lower_status WHERE cert_status LIKE '%expiring%'
UNION ALL BY NAME
SELECT run_date, 3 AS section_no, 'Invalid Certificates' AS title, hostname, port, error_message
FROM lower_status WHERE issue_category <> 'SSL_CERT_OK' AND cert_status NOT LIKE '%expired%'
