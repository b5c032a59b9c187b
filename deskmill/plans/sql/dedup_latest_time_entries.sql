SELECT * EXCLUDE (ingestion_timestamp, record_hash),
       count(*) OVER entity - 1 AS rows_removed,
       count(DISTINCT last_updated) OVER entity AS version_count
FROM time_entries
WINDOW entity AS (PARTITION BY tenant_id, id)
QUALIFY row_number() OVER (entity ORDER BY last_updated DESC, row_seq DESC) = 1
