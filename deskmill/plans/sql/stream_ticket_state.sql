-- uses: source_values
SELECT tenant_id, id, record_seq, status.name AS status, priority.name AS priority,
       owner.name AS owner_name, actualhours AS actual_hours, last_updated,
       min(fetched_at) OVER ticket AS first_fetched, max(fetched_at) OVER ticket AS last_fetched
FROM raw_tickets
JOIN (
    SELECT DISTINCT record_seq, as_time AS last_updated
    FROM source_values WHERE field = 'changeTime'
) USING (record_seq)
WHERE id IS NOT NULL AND last_updated IS NOT NULL
WINDOW ticket AS (PARTITION BY tenant_id, id)
QUALIFY row_number() OVER (ticket ORDER BY last_updated DESC, record_seq DESC) = 1
