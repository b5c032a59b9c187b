-- uses: live_time_entries
SELECT tenant_id, id, if(charge_to_type = 'ServiceTicket', charge_to_id, NULL) AS ticket_id,
       company_id, member_id, time_start, actual_hours,
       row_number() OVER (own ORDER BY time_start DESC, id) AS place,
       (place + 19) // 20 AS page, count(*) OVER own AS total, (total + 19) // 20 AS total_pages,
       page > 1 AS has_prev, page < total_pages AS has_next
FROM live_time_entries
WHERE lower(billable_option) = 'billable'
  AND (time_start AT TIME ZONE 'UTC')::DATE BETWEEN '2025-01-01' AND '2025-06-30'
WINDOW own AS (PARTITION BY tenant_id)
