-- The report lines of each day's last stored run.
-- uses: archived_report_rows
WITH last_runs AS (
    SELECT try_cast(run_date[:10] AS DATE) AS report_date, max(run_date) AS run_date
    FROM result_archive
    WHERE strftime(try_strptime(run_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = run_date
        AND length(run_date) = 19
    GROUP BY 1
)
SELECT * EXCLUDE (run_date) FROM last_runs JOIN archived_report_rows USING (run_date)
