SELECT tenant_id, id, row_seq, record_version, summary, status, priority, company_id, owner_id,
       actual_hours, effective_date, count(*) OVER ticket AS valid_rows
FROM tickets
WHERE effective_date <= '2025-06-15 00:00:00+00'
  AND (expiration_date IS NULL OR expiration_date > '2025-06-15 00:00:00+00')
WINDOW ticket AS (PARTITION BY tenant_id, id)
QUALIFY row_number() OVER (ticket ORDER BY effective_date DESC, row_seq DESC) = 1
