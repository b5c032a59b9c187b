WITH judged AS (
    SELECT *,
           CASE WHEN NOT is_current AND expiration_date IS NULL THEN 'orphan_closed'
                WHEN is_current AND row_number() OVER (
                    PARTITION BY tenant_id, id, is_current
                    ORDER BY effective_date DESC, row_seq DESC) > 1 THEN 'overlap_closed'
                ELSE 'kept' END AS action
    FROM tickets
), repaired AS (
    SELECT row_seq, tenant_id, id, record_version, status, effective_date,
           if(action = 'kept', expiration_date, '2025-07-01 00:00:00+00') AS expiration_date,
           is_current AND action = 'kept' AS is_current, action
    FROM judged
)
SELECT * FROM repaired WHERE is_current OR expiration_date >= '2018-07-01 00:00:00+00'
