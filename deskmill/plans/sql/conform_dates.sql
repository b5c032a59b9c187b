-- uses: source_values
WITH read AS (
    SELECT record_seq, tenant_id, field AS field_name, trim(as_text, ' ') AS typed,
           CASE WHEN is_number AND as_number BETWEEN 1000000000 AND 2147483647
                THEN make_timestamp((as_number * 1000000)::BIGINT)
                WHEN is_number AND as_number BETWEEN 1000000000000 AND 2147483647000
                THEN make_timestamp((as_number * 1000)::BIGINT)
                WHEN regexp_full_match(
                    typed, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
                THEN try_strptime(left(typed, 19), '%Y-%m-%dT%H:%M:%S')
                WHEN regexp_full_match(typed, '\d{4}[-/]\d\d?[-/]\d\d?')
                THEN try_strptime(typed, ['%Y-%m-%d', '%Y/%m/%d'])
                WHEN regexp_full_match(typed, '\d\d?[-/]\d\d?[-/]\d{4}')
                THEN coalesce(try_strptime(typed, '%m/%d/%Y'), try_strptime(typed, '%d/%m/%Y'),
                              try_strptime(typed, '%d-%m-%Y'))
           END::DATE AS parsed
    FROM source_values
    WHERE (endpoint, field) IN (
        ('company/companies', 'dateAcquired'), ('company/contacts', 'birthDay'))
)
SELECT DISTINCT record_seq, tenant_id, field_name,
       CASE WHEN year(parsed) BETWEEN 1900 AND 2100 THEN parsed END AS date_value
FROM read
