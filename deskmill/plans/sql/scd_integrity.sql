SELECT tenant_id, count(DISTINCT id) FILTER (claims > 1) AS overlapping_current,
       count(*) FILTER (NOT is_current AND expiration_date IS NULL) AS orphaned,
       count(*) FILTER (effective_date > '2025-07-01 00:00:00+00') AS future_effective,
       count(*) FILTER (expiration_date <= effective_date) AS invalid_ranges,
       overlapping_current + orphaned + future_effective + invalid_ranges AS total_issues,
       if(total_issues = 0, 'healthy', 'issues_found') AS health_status,
       count(*) FILTER (NOT is_current AND expiration_date < '2018-07-01 00:00:00+00')
           AS past_retention
FROM (SELECT *, sum(is_current::INT) OVER (PARTITION BY tenant_id, id) AS claims FROM tickets)
GROUP BY tenant_id
