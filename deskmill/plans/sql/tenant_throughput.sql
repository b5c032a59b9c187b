-- uses: attempts
SELECT *, if(processing_time > 0, 60 * (records_processed / processing_time), NULL)
           AS records_per_minute,
       if(records_processed > 0, api_calls / records_processed, NULL) AS calls_per_record,
       CASE WHEN records_per_minute < 5000 THEN 'alert'
            WHEN records_per_minute < 10000 THEN 'below_target'
            WHEN records_per_minute >= 10000 THEN 'on_target' END AS rating
FROM (
    SELECT tenant_id, (ended_at AT TIME ZONE 'UTC')::DATE AS run_day,
           coalesce(sum(records_processed), 0)::BIGINT AS records_processed,
           coalesce(sum(processing_time), 0) AS processing_time,
           coalesce(sum(api_calls), 0)::BIGINT AS api_calls
    FROM attempts WHERE tenant_id IS NOT NULL GROUP BY ALL
)
