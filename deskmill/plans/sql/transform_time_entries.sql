-- omits: record_hash
-- uses: mapped_time_entries
SELECT * EXCLUDE (fetched_at) FROM mapped_time_entries
