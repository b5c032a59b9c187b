-- uses: table_names, live, live_tickets, live_companies
WITH recent AS (
    FROM live_tickets WHERE tenant_id = 'kelvundo' AND created_date >= '2025-06-01 00:00:00+00'
), items AS (
    SELECT 'total_' || table_name AS widget, NULL AS company_id, NULL AS name, count(id) AS value
    FROM table_names LEFT JOIN (FROM live WHERE tenant_id = 'kelvundo') USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'ticket_status', NULL, status, count(*) FROM recent GROUP BY status
    UNION ALL
    SELECT 'top_companies', t.company_id, c.company_name, count(*)
    FROM recent t LEFT JOIN live_companies c ON c.tenant_id = t.tenant_id AND c.id = t.company_id
    WHERE t.company_id IS NOT NULL
    GROUP BY t.company_id, c.company_name
)
SELECT 'kelvundo' AS tenant_id, widget,
       row_number() OVER (PARTITION BY widget ORDER BY value DESC, company_id, name)::INT AS place,
       company_id, name, value
FROM items
QUALIFY widget <> 'top_companies' OR place <= 10
