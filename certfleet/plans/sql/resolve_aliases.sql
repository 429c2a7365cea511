-- Where each listed hostname leads.
-- uses: resolved_names
SELECT * FROM resolved_names
WHERE hostname IN (SELECT regexp_replace(lower(hostname), '\.\z', '') FROM host_list)
