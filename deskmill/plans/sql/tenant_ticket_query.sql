SELECT row_number() OVER (ORDER BY t.last_updated DESC, row_seq DESC)::INT AS place,
       tenant_id, id, summary, status, priority, company_name,
       nullif(actual_hours, 0) AS actual_hours, approved,
       strftime(created_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_date,
       strftime(last_updated AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS last_updated,
       strftime(effective_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS effective_date,
       nullif(record_version, 0) AS record_version
FROM tickets t
WHERE tenant_id = 'kelvundo' AND is_current AND status <> 'Closed'
QUALIFY place <= 100
