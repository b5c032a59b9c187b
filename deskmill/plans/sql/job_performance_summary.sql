-- uses: attempts
WITH sums AS (
    SELECT job_id, total_records_processed AS reported,
           (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 AS duration_seconds,
           coalesce(sum(records_processed), 0)::BIGINT AS chunk_records,
           coalesce(sum(api_calls), 0)::BIGINT AS api_calls,
           coalesce(sum(a.error_count), 0)::BIGINT AS api_errors
    FROM processing_jobs LEFT JOIN attempts a USING (job_id)
    GROUP BY ALL
)
SELECT job_id, if(reported > 0, reported, greatest(chunk_records, 0)) AS actual_records,
       CASE WHEN reported > 0 THEN 'job' WHEN chunk_records > 0 THEN 'chunks' ELSE 'none' END
           AS records_source,
       chunk_records, api_calls, api_errors, duration_seconds,
       if(duration_seconds > 0, actual_records / duration_seconds, NULL) AS throughput,
       if(api_calls > 0, 100 * (api_calls - api_errors) / api_calls, NULL) AS api_efficiency,
       if(api_calls > 0, chunk_records / api_calls, NULL) AS records_per_call
FROM sums
