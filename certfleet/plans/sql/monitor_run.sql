-- The report of a run over the recorded network.
-- uses: snapshot_results
SELECT section_no, title, hostname, port,
    if(section_no < 3, cert_issuer, NULL) AS cert_issuer,
    if(section_no < 3, valid_to, NULL) AS valid_to,
    if(section_no = 2, days_to_expiry, NULL) AS days_to_expiry,
    if(section_no = 3, error_message, NULL) AS error_message
FROM snapshot_results
JOIN (VALUES
    ('expired', 1, 'Expired Certificates'),
    ('expiring soon', 2, 'Expiring Soon Certificates'),
    ('invalid', 3, 'Invalid Certificates')
) sections(cert_status, section_no, title) USING (cert_status)
