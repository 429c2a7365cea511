-- The latest check of each endpoint.
-- uses: checks
SELECT * FROM checks QUALIFY check_no = max(check_no) OVER (PARTITION BY endpoint_id)
