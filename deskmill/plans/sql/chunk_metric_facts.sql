-- uses: attempts
SELECT * FROM (
    SELECT chunk_id, attempt,
           unnest(['ChunkProcessed', 'ChunkRecordsProcessed', 'ChunkProcessingTime',
                   'ChunkApiCalls', 'ChunkErrors', 'ChunkThroughput']) AS metric_name,
           job_id, tenant_id, table_name,
           unnest([1, coalesce(records_processed, 0), coalesce(processing_time, 0),
                   if(api_calls > 0, api_calls, NULL), if(error_count > 0, error_count, NULL),
                   if(processing_time > 0, coalesce(records_processed, 0) / processing_time, NULL)
           ]) AS metric_value,
           unnest(['Count', 'Count', 'Seconds', 'Count', 'Count', 'Count/Second']) AS unit,
           ended_at AS ts
    FROM attempts
)
WHERE metric_value IS NOT NULL
