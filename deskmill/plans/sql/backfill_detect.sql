-- omits: job_id
SELECT tenant_id, service, created_at, TIMESTAMPTZ '2023-07-02 00:00:00+00' AS start_date,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS end_date, 30 AS chunk_size_days,
       'pending' AS job_status
FROM tenant_services
ANTI JOIN (
    FROM processing_jobs WHERE processing_mode = 'backfill' AND status IN ('active', 'pending')
) USING (tenant_id, service)
WHERE created_at > '2025-06-30 00:00:00+00'
