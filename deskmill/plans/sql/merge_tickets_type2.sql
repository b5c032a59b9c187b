-- uses: ticket_feed, live_ticket_contents
WITH candidates AS (
    SELECT * FROM ticket_feed
    QUALIFY record_seq = max(record_seq) OVER (PARTITION BY tenant_id, id, last_updated)
), added AS (
    SELECT c.*,
           (coalesce(top, 0) + row_number() OVER (entity ORDER BY c.last_updated))::INT
               AS record_version,
           row_number() OVER (entity ORDER BY c.last_updated DESC) - 1 AS followers,
           TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_seconds(followers) AS effective_date,
           if(followers = 0, NULL, effective_date + INTERVAL 1 SECOND) AS expiration_date,
           followers = 0 AS is_current
    FROM candidates c
    LEFT JOIN live_ticket_contents l USING (tenant_id, id)
    LEFT JOIN (
        SELECT tenant_id, id, max(record_version) AS top FROM tickets GROUP BY ALL
    ) USING (tenant_id, id)
    WHERE l.content IS NULL OR c.last_updated >= l.last_updated AND c.content <> l.content
    WINDOW entity AS (PARTITION BY tenant_id, id)
), kept AS (
    SELECT t.* REPLACE (
        if(is_current AND ends IS NOT NULL, ends, expiration_date) AS expiration_date,
        is_current AND ends IS NULL AS is_current)
    FROM tickets t
    LEFT JOIN (
        SELECT tenant_id, id, min(effective_date) AS ends FROM added GROUP BY ALL
    ) USING (tenant_id, id)
)
SELECT row_seq, tenant_id, id, record_version, summary, status, priority, company_id, owner_id,
       actual_hours, last_updated, effective_date, expiration_date, is_current
FROM (FROM kept UNION ALL BY NAME FROM added)
