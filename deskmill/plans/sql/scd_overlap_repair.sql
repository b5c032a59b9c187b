SELECT row_seq, tenant_id, id, effective_date,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS expiration_date,
       dense_rank() OVER (ticket ORDER BY effective_date)::INT AS pass_no,
       (min(still_current) OVER ticket = 1)::INT AS current_left
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY tenant_id, id ORDER BY effective_date DESC) AS still_current
    FROM tickets WHERE is_current
)
WINDOW ticket AS (PARTITION BY tenant_id, id)
QUALIFY still_current > 1
