-- omits: record_hash
-- uses: mapped_tickets
SELECT * EXCLUDE (fetched_at) FROM mapped_tickets
