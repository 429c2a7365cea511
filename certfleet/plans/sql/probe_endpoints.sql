-- The attempts of a run over the recorded network.
-- uses: recorded_attempts
SELECT endpoint_id, attempt, hostname, port, not_before, not_after, error
FROM recorded_attempts
WHERE origin = 'list'
