-- uses: table_names, live
WITH grid AS (
    SELECT * FROM (SELECT DISTINCT tenant_id FROM stored), table_names,
        (VALUES ('7d', 7), ('30d', 30), ('90d', 90), ('1y', 365)) AS periods(period, length)
)
SELECT tenant_id, table_name AS entity, period,
       (SELECT count(*) FROM stored s
        WHERE s.tenant_id = g.tenant_id AND s.table_name = g.table_name) AS total_count,
       count(id) AS current_count,
       count(*) FILTER (dated >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_hours(24 * length))
           AS recent_count
FROM grid g LEFT JOIN live USING (tenant_id, table_name)
GROUP BY g.tenant_id, g.table_name, period
