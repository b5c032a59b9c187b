-- uses: live_tickets, live_companies
WITH activity AS (
    SELECT tenant_id, company_id, count(*) AS ticket_count,
           round(coalesce(sum(actual_hours), 0), 2) AS total_hours, avg(actual_hours) AS avg_hours
    FROM live_tickets
    WHERE company_id IS NOT NULL AND created_date >= '2025-06-01 00:00:00+00'
    GROUP BY ALL
)
SELECT a.tenant_id, metric,
       row_number() OVER (
           PARTITION BY a.tenant_id, metric
           ORDER BY if(metric = 'tickets', ticket_count, total_hours) DESC, company_id
       )::INT AS place,
       company_id, company_name, ticket_count, total_hours, avg_hours
FROM (SELECT *, unnest(['tickets', 'hours']) AS metric FROM activity) a
LEFT JOIN live_companies c ON c.tenant_id = a.tenant_id AND c.id = a.company_id
QUALIFY place <= 10
