-- omits: unique_entities
-- uses: stored
SELECT table_name, tenant_id, count(*) AS total_records,
       count(*) FILTER (is_current) AS current_records,
       count(*) FILTER (NOT is_current) AS historical_records,
       min(effective_date) AS earliest_date, max(changed) AS latest_date,
       max(last_updated) AS last_update
FROM stored
GROUP BY ALL
