WITH rules(metric_name, sense, threshold, needed, periods) AS (
    VALUES ('OverallHealthScore', -1, 70, 2, 2), ('RecordsProcessedPerHour', -1, 100, 2, 3),
           ('DataQualityScore', -1, 80, 2, 2), ('IngestionErrorRate', 1, 5, 2, 2),
           ('DataFreshness', 1, 24, 1, 1)
), means AS (
    SELECT metric_name, dims.table_name AS table_name, floor(epoch(ts) / 300) AS n, needed, periods,
           avg(metric_value) AS value_avg,
           max(sense) * (round(avg(metric_value), 6) - max(threshold)) > 0 AS breached
    FROM metric_points JOIN rules USING (metric_name) WHERE metric_value IS NOT NULL GROUP BY ALL
)
SELECT m.metric_name, m.table_name, to_timestamp(m.n * 300) AS period_start, m.value_avg,
       m.breached, sum(o.breached::INT)::INT AS breach_count,
       sum(o.breached::INT) >= max(m.needed) AS in_alarm
FROM means m
JOIN means o ON o.metric_name = m.metric_name AND o.table_name IS NOT DISTINCT FROM m.table_name
    AND o.n <= m.n AND o.n > m.n - m.periods
GROUP BY ALL
