-- uses: mapped_time_entries, live_time_entries
WITH newest AS (
    SELECT * FROM mapped_time_entries WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, id ORDER BY last_updated DESC, record_seq DESC) = 1
)
SELECT tenant_id, id, company_id, member_id, date_entered, actual_hours, billable_option,
       last_updated, origin
FROM (
    SELECT *, 'stored' AS origin FROM live_time_entries
    UNION ALL BY NAME
    SELECT *, 'reprocessed' AS origin FROM newest
    WHERE date_entered >= '2025-06-01 00:00:00+00' AND date_entered < '2025-07-01 00:00:00+00'
)
QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY last_updated DESC, origin) = 1
    AND date_entered >= '2025-06-01 00:00:00+00' AND date_entered < '2025-07-01 00:00:00+00'
