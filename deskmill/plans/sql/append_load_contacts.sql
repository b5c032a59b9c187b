-- uses: mapped_contacts
SELECT tenant_id, id, company_id, company_name, first_name, last_name, title, relationship, type,
       department, inactive_flag, last_updated, last_updated_by, origin
FROM (
    SELECT *, 'stored' AS origin FROM contacts
    UNION ALL BY NAME
    SELECT *, 'incoming' AS origin FROM mapped_contacts WHERE last_updated IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, id, last_updated ORDER BY origin, record_seq DESC, row_seq DESC) = 1
