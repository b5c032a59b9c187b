-- omits: list_json
-- uses: raw_rows
WITH RECURSIVE nodes AS (
    SELECT DISTINCT record_seq, tenant_id, []::VARCHAR[] AS steps, document AS node
    FROM raw_rows WHERE NOT nested AND document IS NOT NULL
    UNION ALL
    SELECT record_seq, tenant_id, steps || [step], json_extract(node, '/' || step)::VARCHAR
    FROM (SELECT *, unnest(json_keys(node)) AS step FROM nodes)
)
SELECT record_seq, tenant_id, array_to_string(steps, '__') AS leaf_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN if(node = '[]', 'null', 'list')
            ELSE 'number' END AS value_kind,
       CASE WHEN value_kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN value_kind = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN value_kind = 'list' THEN json_array_length(node)::INT END AS list_length
FROM nodes
WHERE json_type(node) <> 'OBJECT'
