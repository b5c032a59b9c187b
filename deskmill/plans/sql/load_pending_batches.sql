-- Each batch's record is compared with the newest of the stored row and all earlier records.
-- uses: records, mapped_tickets, live, live_ticket_contents
WITH dated AS (
    SELECT DISTINCT canonical_table AS table_name, tenant_id, id, record_seq, last_updated,
           (fetched_at AT TIME ZONE 'UTC')::DATE AS batch_day
    FROM records WHERE loadable AND canonical_table IS NOT NULL
), contents AS (
    SELECT DISTINCT record_seq, to_json(struct_pack(
        *COLUMNS(* EXCLUDE (record_seq, source_system, fetched_at))))::VARCHAR AS content
    FROM mapped_tickets
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, tenant_id, batch_day) AS batch_rows
    FROM dated LEFT JOIN contents USING (record_seq)
    QUALIFY row_number() OVER (
        PARTITION BY table_name, tenant_id, id, batch_day
        ORDER BY last_updated DESC, record_seq DESC) = 1
), states AS (
    SELECT table_name, tenant_id, id, last_updated, batch_day, content FROM newest
    UNION ALL
    SELECT table_name, tenant_id, id, live.last_updated, DATE '0001-01-01', content
    FROM live LEFT JOIN live_ticket_contents USING (tenant_id, id)
), actions AS (
    SELECT n.*,
           CASE WHEN s.id IS NULL THEN 'inserted'
                WHEN n.last_updated > s.last_updated THEN 'updated'
                WHEN n.last_updated = s.last_updated AND n.content <> s.content THEN 'updated'
                ELSE 'skipped' END AS outcome
    FROM newest n
    LEFT JOIN states s ON s.table_name = n.table_name AND s.tenant_id = n.tenant_id
        AND s.id = n.id AND s.batch_day < n.batch_day
    QUALIFY row_number() OVER (
        PARTITION BY n.record_seq ORDER BY s.last_updated DESC, s.batch_day DESC) = 1
), batches AS (
    SELECT tenant_id, table_name, batch_day, batch_rows,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'updated') AS updated,
           count(*) FILTER (outcome = 'skipped') AS skipped
    FROM actions GROUP BY ALL
)
SELECT batches.*,
       (coalesce(held, 0) + sum(inserted) OVER (
           PARTITION BY tenant_id, table_name ORDER BY batch_day))::BIGINT AS live_ids
FROM batches
LEFT JOIN (SELECT tenant_id, table_name, count(*) AS held FROM live GROUP BY ALL)
    USING (tenant_id, table_name)
