-- uses: live_companies, live_contacts
SELECT p.tenant_id, p.id, first_name, last_name, title, department, relationship, type,
       inactive_flag, company_id, c.company_name, p.last_updated
FROM live_contacts p
LEFT JOIN live_companies c ON c.tenant_id = p.tenant_id AND c.id = p.company_id
