-- The mapped raw rows that a full and an incremental sync take.
-- uses: records, enabled_endpoints
WITH enabled AS (
    SELECT r.*, canonical_table AS table_name, watermark
    FROM records r JOIN enabled_endpoints USING (tenant_id, service, endpoint)
    WHERE canonical_table IS NOT NULL
)
SELECT 'full' AS sync, * FROM enabled
UNION ALL
SELECT DISTINCT ON (record_seq) 'incremental', * FROM enabled
WHERE if(watermark IS NULL, document IS NOT NULL, times['changeTime'] > watermark)
