-- omits: record_hash
-- uses: mapped_companies
SELECT * EXCLUDE (fetched_at) FROM mapped_companies
