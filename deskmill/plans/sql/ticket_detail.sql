-- uses: live_companies, live_contacts, live_tickets, live_time_entries
SELECT t.tenant_id, t.id, t.summary, t.status, t.company_id, c.company_name, t.contact_id,
       p.first_name AS contact_first_name, p.last_name AS contact_last_name, t.budget_hours,
       count(e.id) AS entry_count, count(DISTINCT e.member_id) AS member_count,
       coalesce(sum(e.actual_hours), 0) AS logged_hours,
       coalesce(sum(e.actual_hours) FILTER (lower(e.billable_option) = 'billable'), 0)
           AS billable_hours,
       max(e.time_start) AS last_work
FROM live_tickets t
LEFT JOIN live_companies c ON c.tenant_id = t.tenant_id AND c.id = t.company_id
LEFT JOIN live_contacts p ON p.tenant_id = t.tenant_id AND p.id = t.contact_id
LEFT JOIN live_time_entries e
    ON e.tenant_id = t.tenant_id AND e.charge_to_id = t.id AND e.charge_to_type = 'ServiceTicket'
GROUP BY ALL
