-- The loadable nested tickets, each once, with their fields gathered for comparison.
-- uses: mapped_tickets
SELECT DISTINCT *,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (record_seq, source_system, fetched_at))))::VARCHAR
           AS content,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (
           record_seq, source_system, fetched_at, last_updated, last_updated_by))))::VARCHAR
           AS tracked
FROM mapped_tickets
WHERE last_updated IS NOT NULL AND record_seq IN (SELECT record_seq FROM raw_tickets)
