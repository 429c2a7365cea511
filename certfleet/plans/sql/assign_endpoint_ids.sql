-- Every stored run's addresses and the present list's, with ids in order of first listing.
WITH lists AS (
    SELECT (dense_rank() OVER (ORDER BY run_date NULLS LAST))::INT AS list_no, hostname, port
    FROM (
        SELECT run_date, hostname, port FROM result_archive WHERE run_date IS NOT NULL
        UNION ALL SELECT NULL, hostname, port FROM host_list
    )
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY list_no, hostname, port) AS copy_no FROM lists
), dated AS (
    SELECT *, min(list_no) OVER (PARTITION BY hostname, port, copy_no) AS first_list_no FROM copies
)
SELECT list_no, hostname, port, copy_no,
    dense_rank() OVER (ORDER BY first_list_no, hostname NULLS FIRST, port NULLS FIRST, copy_no)
        AS endpoint_id,
    first_list_no
FROM dated
