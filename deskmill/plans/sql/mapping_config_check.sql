WITH fields AS (
    SELECT *, count(field_type) OVER field = 0 AS untyped,
           count(source_path) OVER field = 0 AS unsourced,
           NOT regexp_full_match(
               split_part(regexp_replace(field_type, '^Nullable\((.*)\)$', '\1'), ' DEFAULT ', 1),
               'String|Bool|Date|DateTime|UUID|Float32|Float64|U?Int(8|16|32|64)')
               AND field_type IS NOT NULL AS bad
    FROM field_mappings
    WINDOW field AS (PARTITION BY canonical_table, canonical_field)
)
SELECT canonical_table,
       if(count(*) FILTER (scd_type = 'type_2') > 0, 'type_2', 'type_1') AS scd_type,
       (count(*) FILTER (scd_type = 'type_2') > 0) = (canonical_table = 'tickets')
           AS scd_as_expected,
       list_sort(list(DISTINCT service)) AS services,
       count(DISTINCT canonical_field) AS field_count,
       list_sort(list_distinct(list(if(untyped, canonical_field, NULL)))) AS untyped_fields,
       list_sort(list_distinct(list(if(unsourced, canonical_field, NULL)))) AS unsourced_fields,
       list_sort(list_distinct(list(if(bad, canonical_field, NULL)))) AS badly_typed_fields
FROM fields
GROUP BY canonical_table
