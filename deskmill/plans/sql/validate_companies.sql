-- uses: records
SELECT DISTINCT record_seq, tenant_id, id, texts['company_name'] AS name,
       list_filter([
           if(coalesce(trim(id, ' '), '') = '', 'missing_id', NULL),
           if(coalesce(trim(name, ' '), '') = '', 'missing_name', NULL),
           if(texts['dateEntered'] IS NOT NULL AND iso_times['dateEntered'] IS NULL,
              'bad_created_date', NULL),
           if(texts['last_updated'] IS NOT NULL AND iso_times['last_updated'] IS NULL,
              'bad_updated_date', NULL)
       ], lambda e: e IS NOT NULL) AS errors,
       len(errors) = 0 AS is_valid
FROM records
WHERE canonical_table = 'companies'
