-- uses: enabled_records, mapped_tickets, live, live_ticket_contents
WITH newest AS (
    SELECT * FROM enabled_records WHERE loadable
    QUALIFY row_number() OVER (
        PARTITION BY sync, table_name, tenant_id, id
        ORDER BY last_updated DESC, record_seq DESC) = 1
), unchanged_tickets AS (
    SELECT record_seq FROM (
        SELECT record_seq, to_json(struct_pack(
            *COLUMNS(* EXCLUDE (record_seq, source_system, fetched_at))))::VARCHAR AS content
        FROM mapped_tickets
    ) SEMI JOIN live_ticket_contents USING (content)
), actions AS (
    SELECT sync, table_name, tenant_id,
           CASE WHEN l.row_seq IS NULL THEN 'inserted'
                WHEN n.last_updated > l.last_updated THEN 'updated'
                WHEN n.last_updated = l.last_updated AND table_name = 'tickets'
                     AND record_seq NOT IN (FROM unchanged_tickets) THEN 'updated'
                ELSE 'skipped' END AS outcome
    FROM newest n LEFT JOIN live l USING (table_name, tenant_id, id)
    UNION ALL
    SELECT sync, table_name, tenant_id, if(loadable, 'usable', 'rejected') FROM enabled_records
    UNION ALL
    SELECT unnest(['full', 'incremental']), table_name, tenant_id, 'live' FROM live
)
SELECT sync, tenant_id, table_name,
       count(*) FILTER (outcome IN ('usable', 'rejected')) AS raw_rows,
       count(*) FILTER (outcome = 'rejected') AS rejected_rows,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome IN ('live', 'inserted')) AS live_ids
FROM actions
GROUP BY ALL
HAVING raw_rows > 0
