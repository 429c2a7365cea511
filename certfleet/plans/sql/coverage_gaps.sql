-- Listed endpoints that missed a finished run, and logged endpoints that are not listed.
-- uses: finished_runs
WITH attendance AS (
    SELECT DISTINCT run_id, endpoint_id, true AS attended FROM probe_attempts
), last_attempts AS (
    SELECT endpoint_id, max(observed_at) AS last_attempt_at FROM probe_attempts GROUP BY 1
), expected AS (
    SELECT endpoint_id, count(*) AS expected_runs, count(*) - count(attended) AS missed_runs
    FROM host_list
    JOIN finished_runs ON added_at IS NULL OR started_at >= added_at
    LEFT JOIN attendance USING (run_id, endpoint_id)
    GROUP BY endpoint_id
)
SELECT endpoint_id, if(last_attempt_at IS NULL, 'never_probed', 'skipped') AS gap, expected_runs,
    missed_runs, last_attempt_at
FROM expected LEFT JOIN last_attempts USING (endpoint_id) WHERE missed_runs > 0
UNION ALL
SELECT endpoint_id, 'unlisted', 0, 0, last_attempt_at
FROM last_attempts ANTI JOIN host_list USING (endpoint_id)
