-- uses: log_lines
SELECT *, count(*) FILTER (5 * error_lines > line_count) OVER (
           PARTITION BY function_name ORDER BY epoch(period_start) RANGE 600 PRECEDING
       )::INT AS breach_count,
       breach_count = 3 AS in_alarm
FROM (
    SELECT function_name, to_timestamp(floor(epoch(logged_at) / 300) * 300) AS period_start,
           count(*) AS line_count, count(*) FILTER (contains(message, 'ERROR')) AS error_lines,
           100 * error_lines / line_count AS error_rate
    FROM log_lines GROUP BY 1, 2
)
