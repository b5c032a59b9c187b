-- uses: ticket_feed
WITH fetches AS (
    SELECT * FROM ticket_feed
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, id, fetched_at ORDER BY last_updated DESC, record_seq DESC) = 1
), timely AS (
    SELECT * FROM fetches
    QUALIFY last_updated = max(last_updated) OVER (PARTITION BY tenant_id, id ORDER BY fetched_at)
), changes AS (
    SELECT * FROM timely
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY tenant_id, id ORDER BY fetched_at)
)
SELECT tenant_id, id, row_number() OVER ticket::INT AS record_version, record_seq, status, priority,
       actual_hours, last_updated, fetched_at AS effective_date,
       lead(fetched_at) OVER ticket AS expiration_date, expiration_date IS NULL AS is_current
FROM changes
WINDOW ticket AS (PARTITION BY tenant_id, id ORDER BY fetched_at)
