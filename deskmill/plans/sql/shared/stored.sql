-- The rows of all four warehouse tables, with the columns that they have in common.
SELECT 'companies' AS table_name, row_seq, tenant_id, id, last_updated, true AS is_current,
       last_updated AS dated, last_updated AS changed, NULL::VARCHAR AS company_id,
       NULL::TIMESTAMPTZ AS effective_date, NULL::TIMESTAMPTZ AS expiration_date,
       ingestion_timestamp AS visible_from
FROM companies
UNION ALL
SELECT 'contacts', row_seq, tenant_id, id, last_updated, true,
       last_updated, last_updated, company_id, NULL, NULL, ingestion_timestamp
FROM contacts
UNION ALL
SELECT 'tickets', row_seq, tenant_id, id, last_updated, is_current,
       created_date, effective_date, company_id, effective_date, expiration_date,
       greatest(ingestion_timestamp, effective_date)
FROM tickets
UNION ALL
SELECT 'time_entries', row_seq, tenant_id, id, last_updated, true,
       date_entered, last_updated, company_id, NULL, NULL, ingestion_timestamp
FROM time_entries
