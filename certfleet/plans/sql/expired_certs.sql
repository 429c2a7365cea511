-- The latest stored run's expired results.
-- uses: lower_status, latest_run_date
SELECT * FROM lower_status SEMI JOIN latest_run_date USING (run_date)
WHERE cert_status LIKE '%expired%'
