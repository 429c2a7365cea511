-- The standard status of each stored wording.
SELECT stored_status,
    CASE
        WHEN stored_status ILIKE '%invalid%' THEN 'invalid'
        WHEN stored_status ILIKE '%expired%' THEN 'expired'
        WHEN stored_status ILIKE '%expiring%' THEN 'expiring soon'
        WHEN stored_status ILIKE '%valid%' THEN 'valid'
        ELSE 'invalid'
    END AS cert_status,
    n
FROM (SELECT cert_status AS stored_status, count(*) AS n FROM result_archive GROUP BY 1)
