-- uses: log_lines
SELECT tenant_id,
       CASE WHEN error_type IN ('timeout', 'rate_limit', 'authentication') THEN 'api_errors'
            WHEN error_type IN ('memory_limit', 'data_validation') THEN 'processing_errors'
            WHEN error_type IN ('function_limit', 'store_throttle', 'storage_error')
            THEN 'infrastructure_errors' ELSE 'other' END AS category,
       count(*) AS error_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY tenant_id) AS share_pct,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM log_lines
WHERE contains(message, 'ERROR')
GROUP BY tenant_id, category
