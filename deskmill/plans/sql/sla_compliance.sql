SELECT run_day, sla_class, limit_seconds, count(*) AS job_count,
       count(*) FILTER (status = 'completed' AND took <= limit_seconds) AS within_sla,
       100 * within_sla / job_count AS compliance_pct, compliance_pct >= 95 AS meets_target
FROM (
    SELECT (created_at AT TIME ZONE 'UTC')::DATE AS run_day, status,
           (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 AS took,
           CASE WHEN tenant_count <= 1 THEN 1 WHEN tenant_count <= 10 THEN 2 ELSE 3 END AS size,
           ['single_tenant', 'multi_tenant_10', 'multi_tenant_100'][size] AS sla_class,
           [1800, 7200, 21600][size] AS limit_seconds
    FROM processing_jobs
    WHERE processing_mode <> 'backfill' AND status IN ('completed', 'partial_success', 'failed')
      AND updated_at IS NOT NULL AND tenant_count IS NOT NULL
)
GROUP BY run_day, sla_class, limit_seconds
