-- uses: records
SELECT DISTINCT record_seq, tenant_id, id, texts['default_email_address'] AS email,
       list_filter([
           if(coalesce(id, '') = '', 'missing_id', NULL),
           if(coalesce(texts['first_name'], '') = '', 'missing_first_name', NULL),
           if(coalesce(texts['last_name'], '') = '', 'missing_last_name', NULL),
           if(email <> ''
              AND NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'),
              'bad_email', NULL)
       ], lambda e: e IS NOT NULL) AS errors,
       len(errors) = 0 AS is_valid
FROM records
WHERE canonical_table = 'contacts'
