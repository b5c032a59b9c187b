WITH rates AS (
    SELECT dims.tenant_id AS tenant_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
           coalesce(sum(metric_value) FILTER (metric_name = 'ChunkProcessed'), 0) AS successful,
           coalesce(sum(metric_value) FILTER (metric_name = 'ProcessingErrors'), 0) AS failed,
           100 * successful / nullif(successful + failed, 0) AS success_rate
    FROM metric_points WHERE metric_name IN ('ChunkProcessed', 'ProcessingErrors')
    GROUP BY 1, 2
)
SELECT r.*, earlier.success_rate AS previous_rate
FROM rates r
LEFT JOIN rates earlier ON earlier.tenant_id IS NOT DISTINCT FROM r.tenant_id
    AND earlier.hour_start = r.hour_start - INTERVAL 1 HOUR
