SELECT metric_name, dims.tenant_id AS tenant_id,
       to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS sample_count,
       sum(metric_value) AS value_sum, avg(metric_value) AS value_avg,
       max(metric_value) AS value_max
FROM metric_points
WHERE metric_value IS NOT NULL AND received_at <= ts + INTERVAL 1 HOUR
GROUP BY ALL
