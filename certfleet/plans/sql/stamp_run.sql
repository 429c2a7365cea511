-- The latest finished run as a results table.
-- uses: flatten_details
SELECT *, '2024-02-01 12:00:00' AS run_date FROM flatten_details
