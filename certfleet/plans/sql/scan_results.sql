-- The stored results.
SELECT * FROM result_archive
