-- The latest stored run's failures that are not expired.
-- uses: lower_status, latest_run_date
SELECT * FROM lower_status SEMI JOIN latest_run_date USING (run_date)
WHERE issue_category <> 'SSL_CERT_OK' AND cert_status NOT LIKE '%expired%'
