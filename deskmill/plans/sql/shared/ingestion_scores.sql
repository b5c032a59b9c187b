-- The added billionth keeps floating-point noise from tipping a tie downward.
-- uses: table_names
SELECT * EXCLUDE (success, errors),
       round(success + 1e-9, 2) AS success_rate, round(errors + 1e-9, 2) AS error_rate,
       round(0.7 * success + 0.3 * (100 - least(errors, 100)) + 1e-9, 2) AS health_score
FROM (
    SELECT n.table_name, count(job_id) AS total_jobs,
           count(*) FILTER (status = 'completed') AS successful_jobs,
           count(*) FILTER (status = 'failed') AS failed_jobs,
           coalesce(sum(total_records_processed) FILTER (status = 'completed'), 0)::BIGINT
               AS records_ingested,
           coalesce(sum(error_count), 0)::BIGINT AS ingestion_errors,
           if(total_jobs > 0, 100 * successful_jobs / total_jobs, 100) AS success,
           if(records_ingested > 0, 100 * ingestion_errors / records_ingested, 0) AS errors
    FROM table_names n
    LEFT JOIN processing_jobs j ON j.table_name = n.table_name
        AND created_at BETWEEN '2025-06-30 00:00:00+00' AND '2025-07-01 00:00:00+00'
    GROUP BY n.table_name
)
