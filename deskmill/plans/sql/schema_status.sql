-- uses: column_counts, mapped_columns, stored
SELECT table_name, max(row_count) AS row_count, coalesce(max(tenants), 0) AS tenant_count,
       count(filled_rows)::INT AS column_count,
       coalesce(list(column_name ORDER BY column_name) FILTER (filled_rows IS NULL), [])
           AS missing_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (column_no IS NULL), [])
           AS extra_columns,
       len(missing_columns) = 0 AS is_synchronized
FROM column_counts
FULL JOIN mapped_columns USING (table_name, column_name)
LEFT JOIN (
    SELECT table_name, count(DISTINCT tenant_id) AS tenants FROM stored GROUP BY ALL
) USING (table_name)
GROUP BY table_name
