-- The checks of the latest finished run.
-- uses: checks, finished_runs
SELECT * FROM checks WHERE run_id IN (SELECT run_id FROM finished_runs WHERE recency = 1)
