-- omits: record_hash
-- uses: mapped_contacts
SELECT * EXCLUDE (fetched_at) FROM mapped_contacts
