-- omits: record_hash
-- uses: ticket_feed
SELECT r.record_seq, r.tenant_id, r.id, r.last_updated, b.record_seq AS base_seq,
       CASE WHEN b.record_seq IS NULL THEN 'new' WHEN r.last_updated < b.last_updated THEN 'late'
            WHEN r.content = b.content THEN 'identical' ELSE 'changed' END AS change_type
FROM ticket_feed r
LEFT JOIN ticket_feed b ON b.tenant_id = r.tenant_id AND b.id = r.id
    AND (b.fetched_at, b.record_seq) < (r.fetched_at, r.record_seq)
QUALIFY row_number() OVER (
    PARTITION BY r.record_seq
    ORDER BY b.last_updated DESC, b.fetched_at DESC, b.record_seq DESC) = 1
