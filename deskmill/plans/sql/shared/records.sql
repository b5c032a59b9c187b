-- One row per raw row, with its values by field name.
-- uses: source_values
SELECT *,
       texts['id'] AS id,
       times['last_updated'] AS last_updated,
       id IS NOT NULL AND texts[CASE canonical_table
           WHEN 'companies' THEN 'company_name' WHEN 'contacts' THEN 'first_name'
           WHEN 'tickets' THEN 'summary' ELSE 'actual_hours' END] IS NOT NULL AS accepted,
       accepted AND last_updated IS NOT NULL AS loadable
FROM raw_rows
LEFT JOIN (
    SELECT row_no, max(canonical_table) AS canonical_table,
           map_from_entries(list((field, as_text))) AS texts,
           map_from_entries(list((field, as_number))) AS numbers,
           map_from_entries(list((field, is_number))) AS unquoted,
           map_from_entries(list((field, as_flag))) AS flags,
           map_from_entries(list((field, as_iso_time))) AS iso_times,
           map_from_entries(list((field, as_time))) AS times
    FROM source_values GROUP BY row_no
) USING (row_no)
