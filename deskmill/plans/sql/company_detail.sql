-- uses: live_companies, live_contacts, live_tickets, live_time_entries
SELECT tenant_id, id, company_name, status, coalesce(people, 0) AS contact_count,
       coalesce(raised, 0) AS ticket_count, coalesce(unclosed, 0) AS open_tickets,
       coalesce(entries, 0) AS entry_count, coalesce(logged, 0) AS logged_hours,
       coalesce(newest, []) AS recent_ticket_ids
FROM live_companies
LEFT JOIN (
    SELECT tenant_id, company_id AS id, count(*) AS people
    FROM live_contacts GROUP BY tenant_id, company_id
) USING (tenant_id, id)
LEFT JOIN (
    SELECT tenant_id, company_id AS id, count(*) AS raised,
           count(*) FILTER (status IS DISTINCT FROM 'Closed') AS unclosed,
           list(t.id ORDER BY created_date DESC NULLS LAST, t.id)[:20] AS newest
    FROM live_tickets t GROUP BY tenant_id, company_id
) USING (tenant_id, id)
LEFT JOIN (
    SELECT tenant_id, company_id AS id, count(*) AS entries, sum(actual_hours) AS logged
    FROM live_time_entries GROUP BY tenant_id, company_id
) USING (tenant_id, id)
