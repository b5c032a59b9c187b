-- The added billionth keeps floating-point noise from tipping a tie downward.
-- uses: table_names, stored
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS total_count,
       count(*) FILTER (copies > 1) AS duplicate_count,
       if(table_name = 'tickets', duplicate_count, 0) AS scd_violations,
       round(100 * duplicate_count / greatest(total_count, 1) + 1e-9, 2) AS duplicate_percentage,
       round(100 - 100 * duplicate_count / greatest(total_count, 1) + 1e-9, 2) AS health_score
FROM table_names
LEFT JOIN (
    SELECT table_name, tenant_id, id, count(*) AS copies FROM stored WHERE is_current GROUP BY ALL
) USING (table_name)
GROUP BY table_name
