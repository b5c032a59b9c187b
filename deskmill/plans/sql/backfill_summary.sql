-- uses: attempts
WITH chunks AS (
    SELECT max(job_id) FILTER (is_final) AS job_id,
           bool_or(is_final AND status = 'completed') AS done,
           coalesce(arg_max(table_name, attempt), 'unknown') AS table_name,
           max(chunk_records) AS records, coalesce(sum(error_count), 0) AS errors
    FROM attempts GROUP BY chunk_id
)
SELECT job_id, c.table_name, tenant_id, service, count(*) AS total_chunks,
       count(*) FILTER (done) AS chunks_processed, sum(records)::BIGINT AS records_processed,
       sum(errors)::BIGINT AS error_count, chunks_processed || '/' || total_chunks AS progress,
       if(bool_and(done), 'completed', 'completed_with_errors') AS backfill_status
FROM chunks c JOIN processing_jobs USING (job_id)
WHERE processing_mode = 'backfill'
GROUP BY job_id, c.table_name, tenant_id, service
