-- Each suspect name with each working name one edit away. Edits count code points, while
-- levenshtein counts bytes, so it only narrows the pairs down.
-- uses: logged_attempts
WITH names AS (
    SELECT lower(hostname) AS name, bool_or(is_valid) AS works,
        bool_or(issue_category = 'DATA_INPUT_ERROR') AS had_input_error
    FROM logged_attempts WHERE hostname <> '' GROUP BY 1
), close_pairs AS MATERIALIZED (
    SELECT s.name AS a, w.name AS b
    FROM names s JOIN names w ON abs(length(s.name) - length(w.name)) <= 1
    WHERE NOT s.works AND s.had_input_error AND w.works AND levenshtein(s.name, w.name) <= 4
)
SELECT a AS hostname, b AS suggestion, count(*) OVER (PARTITION BY a) AS suggestions
FROM close_pairs
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1))
        OR substr(a, i + 1) = substr(b, i + 2)
    )
    FOR i IN range(length(a) + 1)
])
