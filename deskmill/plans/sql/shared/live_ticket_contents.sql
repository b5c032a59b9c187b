-- Live tickets with their fields gathered in the same way as those of raw tickets.
-- uses: live_tickets
SELECT tenant_id, id, last_updated,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (
           row_seq, ingestion_timestamp, record_hash,
           effective_date, expiration_date, is_current, record_version))))::VARCHAR AS content
FROM live_tickets
