-- The results of the latest stored run.
SELECT * FROM result_archive QUALIFY run_date = max(run_date) OVER ()
