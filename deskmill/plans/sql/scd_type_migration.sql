-- uses: live_tickets
WITH versions AS (
    SELECT row_seq, row_number() OVER history::INT AS record_version,
           last_updated AS effective_date, lead(last_updated) OVER history AS expiration_date
    FROM companies
    WHERE row_seq IN (SELECT max(row_seq) FROM companies GROUP BY tenant_id, id, last_updated)
    WINDOW history AS (PARTITION BY tenant_id, id ORDER BY last_updated)
)
SELECT 'companies' AS table_name, row_seq, tenant_id, id, last_updated,
       if(record_version IS NULL, 'archive', 'table') AS destination,
       record_version, effective_date, expiration_date,
       if(record_version IS NULL, NULL, expiration_date IS NULL) AS is_current
FROM companies LEFT JOIN versions USING (row_seq)
UNION ALL
SELECT 'tickets', row_seq, tenant_id, id, last_updated, 'table', NULL, NULL, NULL, NULL
FROM live_tickets
UNION ALL
SELECT 'tickets', row_seq, tenant_id, id, last_updated, 'archive',
       record_version, effective_date, expiration_date, is_current
FROM tickets ANTI JOIN live_tickets USING (row_seq)
