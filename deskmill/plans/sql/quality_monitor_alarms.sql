-- The added billionth keeps floating-point noise from tipping a tie downward.
-- uses: table_names, records, stored
WITH grid AS (
    SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_hours(ago) AS run_at,
           run_at - INTERVAL 24 HOUR AS since, ago, table_name
    FROM range(0, 49, 4) AS schedule(ago), table_names
), ingestion AS (
    SELECT run_at, g.table_name,
           coalesce(sum(total_records_processed) FILTER (status = 'completed'), 0) AS ingested,
           if(ingested > 0, 100 * coalesce(sum(error_count), 0) / ingested, 0) AS errors,
           0.7 * if(count(job_id) > 0, 100 * count_if(status = 'completed') / count(job_id), 100)
               + 0.3 * (100 - least(errors, 100)) AS health
    FROM grid g
    LEFT JOIN processing_jobs j ON j.table_name = g.table_name
        AND created_at BETWEEN since AND run_at
    GROUP BY run_at, g.table_name
), calls AS (
    SELECT run_at, table_name, sum(metric_value) FILTER (metric_name = 'Invocations') AS made,
           coalesce(sum(metric_value) FILTER (metric_name = 'Errors'), 0) AS failed,
           if(made > 0, 100 * (made - failed) / made, 100) AS success
    FROM grid LEFT JOIN metric_points ON dims.table_name = table_name AND ts >= since AND ts < run_at
    GROUP BY run_at, table_name
), mapping AS (
    SELECT run_at, table_name, coalesce(100 * avg(loadable::INT), 100) AS mapped
    FROM grid
    LEFT JOIN records ON canonical_table = table_name AND fetched_at >= since AND fetched_at < run_at
    GROUP BY ALL
), entities AS (
    SELECT run_at, g.table_name, tenant_id, id, count(id) AS copies, max(changed) AS changed
    FROM grid g
    LEFT JOIN stored s ON s.table_name = g.table_name AND is_current
        AND (ago = 0 OR visible_from <= run_at)
    GROUP BY ALL
), warehouse AS (
    SELECT run_at, table_name, greatest(sum(copies), 1) AS held,
           100 - 100 * count_if(copies > 1) / held AS loading,
           coalesce((epoch(run_at) - epoch(max(changed))) / 3600, 999) AS age,
           0.6 * 50 * coalesce(sum(copies * ((id <> '')::INT + (tenant_id <> '')::INT)), 0) / held
               + 0.4 * greatest(100 - 100 * age / 24, 0) AS validation
    FROM entities GROUP BY run_at, table_name
), scores AS (
    SELECT run_at, table_name,
           unnest(['ingestion', 'transformation', 'loading', 'validation']) AS stage,
           round(unnest([health, 0.6 * success + 0.4 * mapped, loading, validation]) + 1e-9, 2)
               AS score
    FROM ingestion NATURAL JOIN calls NATURAL JOIN mapping NATURAL JOIN warehouse
), watched(run_at, metric_name, scope, metric_value, low, high, needed, looked_at) AS (
    SELECT run_at, 'OverallHealthScore', 'ALL', avg(score), 70, NULL, 2, 2 FROM scores GROUP BY 1
    UNION ALL SELECT run_at, 'RecordsProcessedPerHour', 'ALL', sum(ingested), 100, NULL, 2, 3
              FROM ingestion GROUP BY 1
    UNION ALL SELECT run_at, 'StageHealthScore', stage, avg(score), 75, NULL, 2, 2
              FROM scores GROUP BY 1, 3
    UNION ALL SELECT run_at, 'DataQualityScore', table_name, avg(score), 80, NULL, 2, 2
              FROM scores GROUP BY 1, 3
    UNION ALL SELECT run_at, 'IngestionErrorRate', table_name, round(errors + 1e-9, 2),
                     NULL, 5, 2, 2 FROM ingestion
    UNION ALL SELECT run_at, 'TransformationSuccessRate', table_name, round(success + 1e-9, 2),
                     95, NULL, 2, 2 FROM calls
    UNION ALL SELECT run_at, 'DataFreshness', table_name, round(age + 1e-9, 2), NULL, 24, 1, 1
              FROM warehouse
), judged AS (
    SELECT *, coalesce(round(metric_value, 6) < low, round(metric_value, 6) > high) AS breached
    FROM watched
)
SELECT run_at, metric_name, scope, metric_value, breached,
       sum(breached::INT) OVER (
           PARTITION BY metric_name, scope ORDER BY run_at ROWS looked_at - 1 PRECEDING)
           >= needed AS in_alarm
FROM judged
