-- uses: records
SELECT DISTINCT record_seq, tenant_id,
       trunc(numbers['numberOfEmployees'])::BIGINT AS number_of_employees,
       numbers['annualRevenue'] AS annual_revenue, flags['leadFlag'] AS lead_flag,
       list_filter([
           if(annual_revenue IS NULL AND trim(texts['annualRevenue'], ' ') <> '',
              'annual_revenue', NULL),
           if(number_of_employees IS NULL AND trim(texts['numberOfEmployees'], ' ') <> '',
              'number_of_employees', NULL)
       ], lambda f: f IS NOT NULL) AS failed_fields
FROM records
WHERE service = 'psa' AND endpoint = 'company/companies'
