-- The sizes of the latest stored run's buckets.
-- uses: latest_run_buckets
SELECT count(*) FILTER (bucket = 'expired') AS expired,
    count(*) FILTER (bucket = 'expiring') AS expiring_soon,
    count(*) FILTER (bucket = 'invalid') AS invalid
FROM latest_run_buckets
