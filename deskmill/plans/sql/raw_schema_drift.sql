-- uses: raw_rows
WITH shapes AS (
    SELECT DISTINCT record_seq, tenant_id, service, endpoint,
           (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, json_keys(document) AS fields
    FROM raw_rows WHERE NOT nested AND document IS NOT NULL
), days AS (
    SELECT tenant_id, service, endpoint, fetch_day, flatten(list(fields)) AS today,
           lag(fetch_day) OVER by_day AS previous_day, lag(today) OVER by_day AS earlier
    FROM shapes GROUP BY tenant_id, service, endpoint, fetch_day
    WINDOW by_day AS (PARTITION BY tenant_id, service, endpoint ORDER BY fetch_day)
)
SELECT tenant_id, service, endpoint, fetch_day, field_name, previous_day,
       if(field_name IN today, 'added', 'removed') AS change_type,
       len(list_filter(today || earlier, lambda k: k = field_name)) AS record_count
FROM (
    SELECT *, unnest(list_distinct(today || earlier)) AS field_name
    FROM days WHERE previous_day IS NOT NULL
)
WHERE (field_name IN today) <> (field_name IN earlier)
