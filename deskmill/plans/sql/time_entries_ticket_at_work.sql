-- uses: live_time_entries
SELECT e.tenant_id, e.id AS entry_id, e.charge_to_id AS ticket_id, e.time_start, e.actual_hours,
       t.id IS NOT NULL AS matched, t.record_version, t.status, t.priority, t.owner_id
FROM live_time_entries e
LEFT JOIN tickets t ON t.tenant_id = e.tenant_id AND t.id = e.charge_to_id
    AND t.effective_date <= e.time_start
    AND (t.expiration_date IS NULL OR t.expiration_date > e.time_start)
WHERE e.charge_to_type = 'ServiceTicket'
QUALIFY row_number() OVER (
    PARTITION BY e.row_seq ORDER BY t.effective_date DESC, t.row_seq DESC) = 1
