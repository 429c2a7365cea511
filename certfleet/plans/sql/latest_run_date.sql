-- The time of the latest stored run.
SELECT max(run_date) AS run_date FROM result_archive
