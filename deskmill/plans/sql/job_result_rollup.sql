-- uses: attempts
SELECT job_id, count(*) AS total_tenants, count(*) FILTER (succeeded) AS successful_tenants,
       count(*) FILTER (NOT succeeded) AS failed_tenants, sum(records)::BIGINT AS total_records,
       coalesce(list(tenant ORDER BY tenant) FILTER (NOT succeeded), []) AS failed_tenant_ids,
       CASE WHEN failed_tenants = 0 THEN 'completed' WHEN successful_tenants = 0 THEN 'failed'
            ELSE 'partial_success' END AS job_status
FROM (
    SELECT job_id, coalesce(tenant_id, 'unknown') AS tenant,
           bool_and(status = 'completed') AS succeeded, sum(chunk_records) AS records
    FROM attempts WHERE is_final GROUP BY ALL
)
GROUP BY job_id
