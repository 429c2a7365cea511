-- The section headings of the latest stored run's report.
-- uses: summary_counts
SELECT *, title || ' (Count: ' || n || ')' AS heading,
    if(n = 0, 'No ' || lower(title) || '.', NULL) AS empty_note
FROM (
    SELECT 1 AS section_no, 'Expired Certificates' AS title, expired AS n FROM summary_counts
    UNION ALL SELECT 2, 'Expiring Soon Certificates', expiring_soon FROM summary_counts
    UNION ALL SELECT 3, 'Invalid Certificates', invalid FROM summary_counts
)
