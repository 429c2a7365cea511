-- Each team's renewals and lapses.
-- uses: renewal_events, lapse_incidents
WITH events AS (
    SELECT endpoint_id, lead_days FROM renewal_events WHERE extension_days > 0
    UNION ALL BY NAME
    SELECT endpoint_id, started_at, fixed_at, warnings FROM lapse_incidents
)
SELECT coalesce(nullif(lower(trim(h.team, ' ')), ''), 'unassigned') AS team,
    count(lead_days) AS renewals, count(*) FILTER (lead_days < 7) AS late_renewals,
    count(started_at) AS lapses, count(started_at) - count(fixed_at) AS open_lapses,
    coalesce(sum(warnings), 0)::BIGINT AS ignored_warnings,
    max(epoch_us(fixed_at) - epoch_us(started_at)) // 3600000000 AS slowest_fix_hours
FROM events LEFT JOIN host_list h USING (endpoint_id)
GROUP BY 1
