-- The report lines of the latest stored run.
-- uses: archived_report_rows, latest_run_date
SELECT * EXCLUDE (run_date) FROM archived_report_rows SEMI JOIN latest_run_date USING (run_date)
