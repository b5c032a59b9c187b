-- The accepted raw rows of contacts with their canonical fields.
-- uses: records
SELECT tenant_id, record_seq, service AS source_system, fetched_at, id,
       texts['company_id'] AS company_id,
       texts['company_name'] AS company_name,
       texts['first_name'] AS first_name,
       texts['last_name'] AS last_name,
       texts['title'] AS title,
       texts['relationship'] AS relationship,
       texts['type'] AS type,
       texts['department'] AS department,
       flags['inactive_flag'] AS inactive_flag,
       times['last_updated'] AS last_updated,
       texts['last_updated_by'] AS last_updated_by,
       texts['address_line1'] AS address_line1,
       texts['city'] AS city,
       texts['state'] AS state,
       texts['zip'] AS zip,
       texts['country'] AS country,
       texts['default_phone_number'] AS default_phone_number,
       texts['default_email_address'] AS default_email_address
FROM records
WHERE canonical_table = 'contacts' AND accepted
