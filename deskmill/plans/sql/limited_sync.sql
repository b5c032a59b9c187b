SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY length(id), id)::INT AS fetch_no,
       id, record_seq, summary, status.name AS status,
       count(*) OVER (PARTITION BY tenant_id) AS available
FROM (
    SELECT * FROM raw_tickets WHERE regexp_full_match(id, '[0-9]+')
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, id ORDER BY fetched_at DESC, record_seq DESC) = 1
)
QUALIFY fetch_no <= 100
