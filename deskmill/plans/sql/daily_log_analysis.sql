-- uses: log_lines
WITH yesterday AS (FROM log_lines WHERE (logged_at AT TIME ZONE 'UTC')::DATE = '2025-06-30')
(
    SELECT 'errors' AS section, error_type AS subject, tenant_id, count(*) AS line_count,
           NULL::DOUBLE AS avg_value, NULL::DOUBLE AS max_value
    FROM yesterday WHERE contains(message, 'ERROR') GROUP BY ALL
    ORDER BY line_count DESC, subject NULLS LAST, tenant_id NULLS LAST LIMIT 50
)
UNION ALL
SELECT 'performance', operation, NULL, count(*), avg(execution_time), max(execution_time)
FROM yesterday WHERE contains(message, 'PERFORMANCE') GROUP BY operation
UNION ALL
SELECT 'memory', function_name, NULL, count(*), avg(memory_used), max(memory_used)
FROM yesterday WHERE contains(message, 'REPORT') GROUP BY function_name
