-- uses: log_lines
SELECT row_number() OVER (ORDER BY logged_at DESC, log_id DESC)::INT AS place,
       log_id, logged_at, tenant_id, table_name, operation, execution_time
FROM log_lines
WHERE execution_time > 300
QUALIFY place <= 100
