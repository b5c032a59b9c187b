-- uses: live_time_entries
SELECT tenant_id, (time_start AT TIME ZONE 'UTC')::DATE AS work_day, count(*) AS entry_count,
       coalesce(sum(actual_hours), 0) AS total_hours,
       coalesce(sum(actual_hours) FILTER (lower(billable_option) = 'billable'), 0)
           AS billable_hours,
       coalesce(sum(actual_hours) FILTER (lower(billable_option) IS DISTINCT FROM 'billable'), 0)
           AS non_billable_hours
FROM live_time_entries
WHERE time_start >= '2025-06-01 00:00:00+00'
GROUP BY ALL
