-- uses: attempts
SELECT chunk_id, max(job_id) FILTER (is_final) AS job_id,
       max(status) FILTER (is_final) AS last_status, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failures, max(chunk_records) AS records_done,
       coalesce(min(start_offset), 0) + records_done AS resume_offset,
       if(max(end_offset) < resume_offset, 0, max(end_offset) - resume_offset) AS records_left,
       CASE WHEN last_status = 'timeout_continuation' THEN 'continue'
            WHEN failures < 3 THEN 'retry' ELSE 'give_up' END AS action
FROM attempts
GROUP BY chunk_id
HAVING last_status <> 'completed'
