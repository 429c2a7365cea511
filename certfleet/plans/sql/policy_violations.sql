-- The rules that the listed endpoints' last known certificates break.
-- uses: checks
WITH last_known AS (
    SELECT * FROM checks SEMI JOIN host_list USING (endpoint_id) WHERE is_valid
    QUALIFY check_no = max(check_no) OVER (PARTITION BY endpoint_id)
), fetched AS (
    SELECT c.*, b.seconds AS not_before_s, regexp_replace(lower(hostname), '\.\z', '') AS host,
        [host, regexp_replace(host, '^[^.]+\.', '*.')] AS fitting_names
    FROM last_known c JOIN certificate_dates b ON b.text = not_before
), violations AS (
    SELECT 'not_yet_valid' AS violation, * FROM fetched
    WHERE epoch_us(observed_at) < not_before_s * 1000000
    UNION ALL SELECT 'too_long_lived', * FROM fetched WHERE not_after_s - not_before_s > 398 * 86400
    UNION ALL SELECT 'self_issued', * FROM fetched WHERE issuer = subject
    UNION ALL SELECT 'no_alt_names', * FROM fetched WHERE alt_names IS NULL OR alt_names = []
    UNION ALL SELECT 'host_not_covered', * FROM fetched
    WHERE alt_names <> [] AND [n FOR n IN alt_names IF list_contains(fitting_names, lower(n))] = []
)
SELECT endpoint_id, violation, hostname, port, cert_issuer, serial_number, valid_from, valid_to,
    observed_at AS last_seen
FROM violations
