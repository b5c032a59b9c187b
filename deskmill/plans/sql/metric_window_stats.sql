SELECT window_minutes,
       to_timestamp(floor(epoch(ts) / 60 / window_minutes) * 60 * window_minutes) AS window_start,
       metric_name, dims.table_name AS table_name, count(*) AS sample_count,
       sum(metric_value) AS value_sum, avg(metric_value) AS value_avg,
       min(metric_value) AS value_min, max(metric_value) AS value_max
FROM (SELECT *, unnest([1, 5, 60]) AS window_minutes FROM metric_points)
WHERE metric_value IS NOT NULL
GROUP BY ALL
