-- The added billionth keeps floating-point noise from tipping a tie downward.
-- uses: table_names, records
WITH calls AS (
    SELECT dims.table_name AS table_name,
           sum(metric_value) FILTER (metric_name = 'Invocations') AS made,
           sum(metric_value) FILTER (metric_name = 'Errors') AS failed
    FROM metric_points WHERE (ts AT TIME ZONE 'UTC')::DATE = '2025-06-30' GROUP BY ALL
), fetched AS (
    SELECT canonical_table AS table_name, count(*) AS seen, count(*) FILTER (NOT loadable) AS bad
    FROM records WHERE (fetched_at AT TIME ZONE 'UTC')::DATE = '2025-06-30' GROUP BY ALL
), rates AS (
    SELECT table_name, coalesce(made, 0) AS invocations, coalesce(failed, 0) AS errors,
           coalesce(seen, 0) AS raw_rows, coalesce(bad, 0) AS mapping_errors,
           if(invocations > 0, 100 * (invocations - errors) / invocations, 100) AS success,
           if(raw_rows > 0, 100 * (raw_rows - mapping_errors) / raw_rows, 100) AS mapping
    FROM table_names LEFT JOIN calls USING (table_name) LEFT JOIN fetched USING (table_name)
)
SELECT table_name, invocations, errors, round(success + 1e-9, 2) AS success_rate,
       raw_rows, mapping_errors,
       round(mapping + 1e-9, 2) AS mapping_success_rate,
       round(0.6 * success + 0.4 * mapping + 1e-9, 2) AS health_score
FROM rates
