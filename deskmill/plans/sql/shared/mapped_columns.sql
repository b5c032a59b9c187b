-- The columns of the tables that the mappings describe.
WITH kinds AS (
    SELECT canonical_table AS table_name,
           if(count(*) FILTER (scd_type = 'type_2') > 0, 'type_2', 'type_1') AS scd_type
    FROM field_mappings GROUP BY canonical_table
), listed AS (
    SELECT canonical_table AS table_name, canonical_field AS column_name, 0 AS part,
           min(field_no) AS place,
           CASE regexp_replace(max(field_type), '^Nullable\((.*)\)$', '\1')
               WHEN 'DateTime' THEN 'timestamp' WHEN 'Float64' THEN 'double'
               WHEN 'Bool' THEN 'boolean' ELSE 'string' END AS data_type,
           max(field_type) LIKE 'Nullable(%' AS is_nullable
    FROM field_mappings GROUP BY canonical_table, canonical_field HAVING count(field_type) > 0
    UNION ALL
    SELECT table_name, name, 1, place, data_type, name = 'expiration_date'
    FROM kinds
    JOIN (VALUES (1, 'tenant_id', 'string'), (2, 'ingestion_timestamp', 'timestamp'),
                 (3, 'record_hash', 'string'), (4, 'effective_date', 'timestamp'),
                 (5, 'expiration_date', 'timestamp'), (6, 'is_current', 'boolean'),
                 (7, 'record_version', 'int')) AS extra(place, name, data_type)
        ON place <= 3 OR scd_type = 'type_2'
)
SELECT table_name, column_name,
       row_number() OVER (
           PARTITION BY table_name ORDER BY part, place NULLS LAST, column_name)::INT AS column_no,
       data_type, is_nullable, scd_type,
       count(*) OVER (PARTITION BY table_name)::INT AS column_count
FROM listed JOIN kinds USING (table_name)
