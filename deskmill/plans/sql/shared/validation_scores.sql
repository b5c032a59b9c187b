-- The added billionth keeps floating-point noise from tipping a tie downward.
-- uses: table_names, stored
SELECT table_name, total_records, tenant_count, round(age + 1e-9, 2) AS freshness_hours,
       round(complete + 1e-9, 2) AS completeness, round(fresh + 1e-9, 2) AS freshness_score,
       round(0.6 * complete + 0.4 * fresh + 1e-9, 2) AS health_score
FROM (
    SELECT table_name, count(id) AS total_records, count(DISTINCT tenant_id) AS tenant_count,
           coalesce(epoch(TIMESTAMPTZ '2025-07-01 00:00:00+00') / 3600 - epoch(max(changed)) / 3600,
                    999) AS age,
           50 * (count(*) FILTER (id <> '') + count(*) FILTER (tenant_id <> ''))
               / greatest(total_records, 1) AS complete,
           greatest(100 - 100 * age / 24, 0) AS fresh
    FROM table_names LEFT JOIN (SELECT * FROM stored WHERE is_current) USING (table_name)
    GROUP BY table_name
)
