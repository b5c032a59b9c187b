-- uses: live_contacts
SELECT tenant_id, id, company_id, last_name, first_name, title, inactive_flag,
       row_number() OVER (own ORDER BY last_name NULLS LAST, first_name NULLS LAST, id) AS place,
       (place + 19) // 20 AS page, count(*) OVER own AS total, (total + 19) // 20 AS total_pages,
       page > 1 AS has_prev, page < total_pages AS has_next
FROM live_contacts
WHERE company_id IS NOT NULL
WINDOW own AS (PARTITION BY tenant_id, company_id)
