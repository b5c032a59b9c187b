-- Each entity's newest row.
SELECT * FROM companies
QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY last_updated DESC, row_seq DESC) = 1
