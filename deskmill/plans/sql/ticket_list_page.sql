-- uses: live_tickets
SELECT tenant_id, row_number() OVER (own ORDER BY created_date DESC, id)::INT AS place,
       id, summary, status, priority, company_name, created_date,
       count(*) OVER own AS total, (total + 19) // 20 AS total_pages, total > 20 AS has_next
FROM live_tickets
WHERE (regexp_matches(summary, 'printer', 'i') OR regexp_matches(description, 'printer', 'i'))
  AND priority IN ('High', 'Critical')
  AND (created_date AT TIME ZONE 'UTC')::DATE BETWEEN '2024-07-01' AND '2025-06-30'
WINDOW own AS (PARTITION BY tenant_id)
QUALIFY place <= 20
