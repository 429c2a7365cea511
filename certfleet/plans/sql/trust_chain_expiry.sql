-- The shortest and the longest-lasting chain of each served certificate.
-- uses: latest_run_checks, authority_paths
SELECT endpoint_id, count(start) > 0 AS has_chain, min(len(members))::INT AS chain_length,
    strftime(make_timestamp(max(lasts_until_s) * 1000000), '%Y-%m-%d') AS chain_valid_to,
    max(lasts_until_s) < not_after_s AS cut_short
FROM latest_run_checks LEFT JOIN authority_paths ON start = issuer AND is_chain
WHERE is_valid
GROUP BY endpoint_id, not_after_s
