-- The finished runs, numbered from the latest.
SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS recency
FROM probe_runs
WHERE finished_at IS NOT NULL
