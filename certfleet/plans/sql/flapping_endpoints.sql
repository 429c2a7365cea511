-- The endpoints with four flips within 21 days.
-- uses: checks
WITH flips AS (
    SELECT endpoint_id, check_no, observed_at, count(*) OVER (PARTITION BY endpoint_id) AS checks
    FROM checks
    QUALIFY is_valid <> lag(is_valid) OVER (PARTITION BY endpoint_id ORDER BY check_no)
), loads AS (
    SELECT endpoint_id, f.check_no, f.observed_at, f.checks, count(*) AS load
    FROM flips f JOIN flips earlier USING (endpoint_id)
    WHERE epoch_us(f.observed_at) - epoch_us(earlier.observed_at) BETWEEN 0 AND 21 * 86400000000
    GROUP BY ALL
)
SELECT endpoint_id, checks, count(*) AS flips, max(load) AS peak_flips,
    first(observed_at ORDER BY load DESC, observed_at) AS peak_at
FROM loads
GROUP BY endpoint_id, checks
HAVING peak_flips >= 4
