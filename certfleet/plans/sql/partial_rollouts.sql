-- The checks that lag behind the newest certificate of their run and subject.
-- uses: checks
WITH compared AS (
    SELECT *, max(not_after_s) OVER peers AS newest_s,
        arg_max(valid_to, not_after_s) OVER peers AS newest_valid_to
    FROM checks WHERE is_valid AND cert_subject NOT IN ('N/A', '')
    WINDOW peers AS (PARTITION BY run_id, lower(cert_subject))
)
SELECT run_id, endpoint_id, hostname, port, cert_subject, valid_to, newest_valid_to,
    count(*) FILTER (not_after_s = newest_s) OVER (PARTITION BY run_id, lower(cert_subject))
        AS updated_endpoints
FROM compared
QUALIFY not_after_s < newest_s
