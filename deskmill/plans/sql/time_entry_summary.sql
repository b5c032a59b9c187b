-- uses: live_time_entries
SELECT tenant_id, group_kind, group_id, max(label) AS group_name, count(*) AS entry_count,
       coalesce(sum(actual_hours), 0) AS total_hours, avg(actual_hours) AS avg_hours,
       count(*) FILTER (billable) AS billable_entries,
       coalesce(sum(actual_hours) FILTER (billable), 0) AS billable_hours
FROM (
    SELECT *, lower(billable_option) = 'billable' AS billable,
           unnest(['member', 'company', 'work_type']) AS group_kind,
           unnest([member_id, company_id, work_type_id]) AS group_id,
           unnest([member_name, company_name, work_type_name]) AS label
    FROM live_time_entries WHERE time_start >= '2025-06-01 00:00:00+00'
)
GROUP BY ALL
