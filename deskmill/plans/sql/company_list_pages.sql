-- uses: live_companies
SELECT tenant_id, id, company_name, company_type, status, city,
       row_number() OVER (own ORDER BY company_name NULLS LAST, id) AS place,
       (place + 19) // 20 AS page, count(*) OVER own AS total, (total + 19) // 20 AS total_pages,
       page > 1 AS has_prev, page < total_pages AS has_next
FROM live_companies
WHERE company_name ILIKE '%tech%' OR company_identifier ILIKE '%tech%'
WINDOW own AS (PARTITION BY tenant_id)
