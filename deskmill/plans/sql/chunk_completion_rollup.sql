-- uses: attempts
SELECT job_id, coalesce(tenant_id, 'unknown') AS tenant_id, coalesce(service, 'unknown') AS service,
       coalesce(table_name, 'unknown') AS table_name, count(*) AS attempts,
       coalesce(sum(records_processed), 0)::BIGINT AS total_records,
       count(DISTINCT chunk_id) FILTER (len(delivered) > 0) AS successful_chunks,
       len(list_distinct(flatten(list(delivered)))) AS file_count,
       list_sort(list_distinct(flatten(list(delivered)))) AS files
FROM (
    SELECT *, coalesce(
        list_filter(files_written, lambda f: f IS NOT NULL AND status = 'completed'), []
    ) AS delivered
    FROM attempts
)
GROUP BY ALL
