-- uses: mapped_companies, live_companies
SELECT tenant_id, id, company_name, company_identifier, company_type, status, address_line1,
       address_line2, city, state, zip, country, territory_id, territory_name, last_updated,
       last_updated_by,
       CASE WHEN count(row_seq) OVER entity = 0 THEN 'inserted'
            WHEN count(record_seq) OVER entity = 0 THEN 'untouched'
            WHEN row_seq IS NULL THEN 'updated' ELSE 'skipped' END AS action
FROM (FROM live_companies UNION ALL BY NAME FROM mapped_companies WHERE last_updated IS NOT NULL)
WINDOW entity AS (PARTITION BY tenant_id, id)
QUALIFY row_number() OVER (
    entity ORDER BY last_updated DESC, row_seq NULLS LAST, record_seq DESC) = 1
