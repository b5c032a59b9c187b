-- uses: attempts
SELECT charged AS tenant_id, count(DISTINCT job_id) AS job_count, sum(cost) AS total_cost,
       coalesce(sum(records_processed), 0)::BIGINT AS total_records,
       if(total_records > 0, total_cost / total_records, 0) AS cost_per_record
FROM (
    SELECT j.job_id, coalesce(a.tenant_id, j.tenant_id) AS charged, records_processed,
           (coalesce(state_transitions, 0) * 2.5e-5 + coalesce(gb_seconds, 0) * 1.66667e-5)
           * coalesce(records_processed / sum(records_processed) OVER (PARTITION BY j.job_id), 1)
               AS cost
    FROM processing_jobs j
    LEFT JOIN attempts a
        ON a.job_id = j.job_id AND a.tenant_id IS NOT NULL AND records_processed > 0
)
GROUP BY charged
