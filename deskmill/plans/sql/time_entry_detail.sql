-- uses: live_companies, live_tickets, live_time_entries
SELECT e.tenant_id, e.id, if(charge_to_type = 'ServiceTicket', charge_to_id, NULL) AS ticket_id,
       t.summary AS ticket_summary, t.status AS ticket_status, e.company_id, c.company_name,
       member_id, member_name, time_start, time_end, hours_deduct, e.actual_hours, billable_option,
       notes, internal_notes, date_entered, e.last_updated
FROM live_time_entries e
LEFT JOIN live_tickets t
    ON t.tenant_id = e.tenant_id AND t.id = e.charge_to_id AND e.charge_to_type = 'ServiceTicket'
LEFT JOIN live_companies c ON c.tenant_id = e.tenant_id AND c.id = e.company_id
