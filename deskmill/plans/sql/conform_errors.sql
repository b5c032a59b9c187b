-- uses: source_values
SELECT record_seq, field AS canonical_field, tenant_id, canonical_table, target_type,
       left(as_text, 100) AS raw_value,
       1 - avg(fails::INT) OVER (PARTITION BY record_seq) AS type_accuracy
FROM (
    SELECT DISTINCT record_seq, field, tenant_id, canonical_table, as_text,
           if(field_type LIKE '%DateTime%', 'timestamp', 'double') AS target_type,
           coalesce(trim(as_text, ' '), '') <> ''
               AND if(target_type = 'double', as_number IS NULL, as_time IS NULL) AS fails
    FROM source_values
    WHERE NOT nested AND source_path IS NOT NULL AND regexp_matches(field_type, 'DateTime|Float64')
)
QUALIFY fails
