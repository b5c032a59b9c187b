-- Each entity's newest current row.
SELECT * FROM tickets WHERE is_current
QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY last_updated DESC, row_seq DESC) = 1
