-- The accepted raw rows of companies with their canonical fields.
-- uses: records
SELECT tenant_id, record_seq, service AS source_system, fetched_at, id,
       texts['company_name'] AS company_name,
       texts['company_identifier'] AS company_identifier,
       texts['company_type'] AS company_type,
       texts['status'] AS status,
       texts['address_line1'] AS address_line1,
       texts['address_line2'] AS address_line2,
       texts['city'] AS city,
       texts['state'] AS state,
       texts['zip'] AS zip,
       texts['country'] AS country,
       texts['territory_id'] AS territory_id,
       texts['territory_name'] AS territory_name,
       times['last_updated'] AS last_updated,
       texts['last_updated_by'] AS last_updated_by,
       texts['phone_number'] AS phone_number,
       texts['fax_number'] AS fax_number,
       texts['website'] AS website,
       numbers['annual_revenue'] AS annual_revenue,
       trunc(numbers['number_of_employees'])::BIGINT AS number_of_employees,
       times['updated_date'] AS updated_date
FROM records
WHERE canonical_table = 'companies' AND accepted
