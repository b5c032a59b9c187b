-- uses: enabled_endpoints, records
SELECT tenant_id, service, endpoint, table_name, sync_mode,
       count(record_seq) AS records_seen,
       count(record_seq) FILTER (written) AS records_written,
       count(record_seq) FILTER (changed IS NULL) AS records_undated,
       greatest(max(watermark), max(changed) FILTER (written)) AS new_watermark
FROM (
    SELECT *, if(watermark IS NULL, is_object, changed > watermark) AS written
    FROM enabled_endpoints
    LEFT JOIN (
        SELECT DISTINCT record_seq, tenant_id, service, endpoint,
               document IS NOT NULL AS is_object, times['changeTime'] AS changed
        FROM records WHERE NOT nested
    ) USING (tenant_id, service, endpoint)
)
GROUP BY ALL
