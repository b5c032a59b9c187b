-- uses: log_lines
SELECT if(grouping(status_code) = 1, 'endpoint', 'status') AS breakdown, endpoint, status_code,
       count(*) AS call_count, avg(response_time) AS avg_response,
       max(response_time) AS max_response, coalesce(sum(record_count), 0)::BIGINT AS total_records,
       avg(if(response_time > 0, coalesce(record_count, 0) / response_time, 0)) AS avg_throughput
FROM log_lines
WHERE contains(message, 'API_CALL')
GROUP BY GROUPING SETS ((endpoint), (endpoint, status_code))
