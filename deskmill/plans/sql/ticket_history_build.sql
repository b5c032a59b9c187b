-- uses: ticket_feed
WITH states AS (
    SELECT * FROM ticket_feed
    QUALIFY record_seq = max(record_seq) OVER (PARTITION BY tenant_id, id, last_updated)
), changes AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY tenant_id, id ORDER BY last_updated)
)
SELECT tenant_id, id, row_number() OVER ticket::INT AS record_version, record_seq, summary, status,
       priority, company_id, owner_id, actual_hours, last_updated AS effective_date,
       lead(last_updated) OVER ticket AS expiration_date, expiration_date IS NULL AS is_current
FROM changes
WINDOW ticket AS (PARTITION BY tenant_id, id ORDER BY last_updated)
