-- uses: log_lines
SELECT function_name, (logged_at AT TIME ZONE 'UTC')::DATE AS log_day, count(*) AS invocations,
       avg(100 * memory_used / memory_allocated) AS avg_used_pct,
       max(100 * memory_used / memory_allocated) AS max_used_pct,
       count(*) FILTER (100 * memory_used > 90 * memory_allocated) AS near_limit
FROM log_lines
WHERE contains(message, 'REPORT') AND memory_used IS NOT NULL AND memory_allocated > 0
GROUP BY ALL
