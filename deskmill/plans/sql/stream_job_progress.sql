-- uses: attempts
SELECT job_id, count(*) AS total_chunks,
       count(*) FILTER (status = 'completed') AS completed_chunks,
       count(*) FILTER (status = 'failed') AS failed_chunks,
       total_chunks - completed_chunks - failed_chunks AS open_chunks,
       sum(chunk_records)::BIGINT AS records_processed,
       100 * completed_chunks / total_chunks AS progress_pct, max(reported) AS last_report
FROM (SELECT *, max(ended_at) OVER (PARTITION BY chunk_id) AS reported FROM attempts)
WHERE is_final
GROUP BY job_id
