-- All raw rows, numbered, with their record as JSON if it is one object.
SELECT row_number() OVER (ORDER BY record_seq) AS row_no, *
FROM (
    SELECT record_seq, tenant_id, service, endpoint, file_key, fetched_at, false AS nested,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
               AS document
    FROM raw_records
    UNION ALL
    SELECT record_seq, tenant_id, 'psa', 'service/tickets', file_key, fetched_at, true,
           to_json(t)::VARCHAR
    FROM raw_tickets t
)
