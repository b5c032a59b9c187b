-- uses: records
SELECT DISTINCT record_seq, tenant_id, id, numbers['actual_hours'] AS actual_hours,
       list_filter([
           if(coalesce(id, '') = '', 'missing_id', NULL),
           CASE WHEN coalesce(texts['actual_hours'], '') = '' THEN 'missing_hours'
                WHEN unquoted['actual_hours'] AND actual_hours = 0 THEN 'missing_hours'
                WHEN actual_hours IS NULL THEN 'bad_hours'
                WHEN actual_hours < 0 THEN 'negative_hours' END
       ], lambda e: e IS NOT NULL) AS errors,
       coalesce(actual_hours > 24, false) AS long_hours_warning,
       len(errors) = 0 AS is_valid
FROM records
WHERE canonical_table = 'time_entries'
