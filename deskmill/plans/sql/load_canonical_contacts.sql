-- uses: mapped_contacts, live_contacts
SELECT tenant_id, id, company_id, company_name, first_name, last_name, title, relationship, type,
       department, inactive_flag, last_updated, last_updated_by,
       CASE WHEN count(row_seq) OVER entity = 0 THEN 'inserted'
            WHEN count(record_seq) OVER entity = 0 THEN 'untouched'
            WHEN row_seq IS NULL THEN 'updated' ELSE 'skipped' END AS action
FROM (FROM live_contacts UNION ALL BY NAME FROM mapped_contacts WHERE last_updated IS NOT NULL)
WINDOW entity AS (PARTITION BY tenant_id, id)
QUALIFY row_number() OVER (
    entity ORDER BY last_updated DESC, row_seq NULLS LAST,
                    (fetched_at AT TIME ZONE 'UTC')::DATE, record_seq DESC) = 1
