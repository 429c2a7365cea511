-- The stretches of each endpoint's checks with one status and category.
-- uses: checks
WITH stretches AS (
    SELECT endpoint_id, cert_status, issue_category, min(check_no) AS first_check,
        min(observed_at) AS started_at, count(*) AS checks
    FROM (
        SELECT *, row_number() OVER (PARTITION BY endpoint_id ORDER BY check_no) - row_number()
            OVER (PARTITION BY endpoint_id, cert_status, issue_category ORDER BY check_no)
            AS stretch
        FROM checks
    )
    GROUP BY endpoint_id, cert_status, issue_category, stretch
)
SELECT endpoint_id, (row_number() OVER in_order)::INT AS period_no, cert_status, issue_category,
    started_at, lead(started_at) OVER in_order AS ended_at, checks
FROM stretches
WINDOW in_order AS (PARTITION BY endpoint_id ORDER BY first_check)
