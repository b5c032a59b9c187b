-- One stored row per ticket and change time.
SELECT * FROM tickets
QUALIFY row_number() OVER (PARTITION BY tenant_id, id, last_updated ORDER BY row_seq DESC) = 1
