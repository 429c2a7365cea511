-- The stored results with their statuses in lower case.
SELECT * REPLACE (lower(cert_status) AS cert_status) FROM result_archive
