SELECT tenant_id, (created_date AT TIME ZONE 'UTC')::DATE AS created_day, count(*) AS ticket_count,
       count(*) FILTER (status = 'Closed') AS closed_count, avg(actual_hours) AS avg_hours
FROM tickets
WHERE is_current AND created_date >= '2025-06-01 00:00:00+00'
GROUP BY ALL
