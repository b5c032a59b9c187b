-- omits: p95, p99
SELECT window_minutes,
       to_timestamp(floor(epoch(ts) / 60 / window_minutes) * 60 * window_minutes) AS window_start,
       count(*) AS sample_count, avg(metric_value) AS value_avg
FROM (SELECT *, unnest([5, 60, 1440]) AS window_minutes FROM metric_points)
WHERE metric_name = 'ChunkProcessingTime' AND metric_value IS NOT NULL
GROUP BY ALL
