-- uses: live_tickets
SELECT tenant_id, period, status, count(*) AS ticket_count,
       coalesce(sum(actual_hours), 0) AS total_hours, avg(actual_hours) AS avg_hours
FROM live_tickets
JOIN (VALUES ('7d', 7), ('30d', 30), ('90d', 90), ('1y', 365), ('all', NULL)) AS p(period, length)
    ON length IS NULL
    OR created_date >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_hours(24 * length)
GROUP BY ALL
