-- uses: mapped_time_entries, live_time_entries
WITH merged AS (
    SELECT tenant_id, actual_hours, last_updated,
           CASE WHEN count(row_seq) OVER entity = 0 THEN 'inserted'
                WHEN count(record_seq) OVER entity = 0 THEN 'untouched'
                WHEN row_seq IS NULL THEN 'updated' ELSE 'skipped' END AS action
    FROM (
        FROM live_time_entries
        UNION ALL BY NAME FROM mapped_time_entries WHERE last_updated IS NOT NULL
    )
    WINDOW entity AS (PARTITION BY tenant_id, id)
    QUALIFY row_number() OVER (
        entity ORDER BY last_updated DESC, row_seq NULLS LAST, record_seq DESC) = 1
)
SELECT tenant_id, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'skipped') AS skipped,
       count(*) FILTER (action = 'untouched') AS untouched, count(*) AS rows_after,
       coalesce(sum(actual_hours), 0) AS hours_after, max(last_updated) AS newest_update
FROM merged
GROUP BY tenant_id
