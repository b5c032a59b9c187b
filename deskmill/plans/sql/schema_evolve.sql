-- uses: column_counts
WITH mapped AS (
    SELECT canonical_table AS table_name, canonical_field AS column_name,
           CASE WHEN max(field_type) LIKE '%DateTime%' THEN 'timestamp'
                WHEN max(field_type) LIKE '%Float64%' THEN 'double'
                WHEN max(field_type) LIKE '%Bool%' THEN 'boolean'
                WHEN max(field_type) IS NOT NULL OR suffix(column_name, '_id') THEN 'string'
                WHEN suffix(column_name, '_flag') THEN 'boolean'
                WHEN suffix(column_name, '_date') THEN 'timestamp'
                WHEN regexp_matches(column_name, '^number_of_employees$|_count$') THEN 'bigint'
                WHEN regexp_matches(column_name, '_hours$|revenue|amount') THEN 'double'
                ELSE 'string' END AS data_type
    FROM field_mappings GROUP BY canonical_table, canonical_field
)
SELECT table_name, column_name,
       CASE WHEN c.row_count IS NULL THEN 'added' WHEN data_type IS NULL THEN 'extra'
            ELSE 'common' END AS column_state,
       if(column_state = 'added', data_type, NULL) AS added_type,
       max(c.row_count) OVER (PARTITION BY table_name) AS row_count,
       coalesce(c.filled_rows, 0) AS filled_rows,
       bool_and(column_state <> 'added') OVER (PARTITION BY table_name) AS was_synchronized
FROM column_counts c FULL JOIN mapped USING (table_name, column_name)
