-- The live rows of all four warehouse tables.
-- uses: stored
SELECT * FROM stored WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY table_name, tenant_id, id ORDER BY last_updated DESC, row_seq DESC) = 1
