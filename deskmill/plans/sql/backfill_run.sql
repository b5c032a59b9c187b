-- uses: records
WITH kept AS (
    SELECT tenant_id, service, canonical_table AS table_name,
           canonical_table IN ('companies', 'contacts') AS master_data,
           (epoch(times[if(canonical_table = 'tickets', 'created_date', 'date_entered')])
            - epoch(TIMESTAMP '2023-07-02')) / 86400 AS day_no,
           CASE WHEN master_data THEN 0 WHEN day_no >= 0 AND day_no < 730 THEN floor(day_no / 30)
           END AS chunk
    FROM records WHERE loadable
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, service, canonical_table, id
        ORDER BY last_updated DESC, record_seq DESC) = 1
)
SELECT tenant_id, service, table_name, master_data, if(master_data, 1, 25) AS total_chunks,
       count(DISTINCT chunk)::INT AS chunks_with_rows, count(chunk) AS records_processed,
       count(*) - count(chunk) AS records_outside,
       coalesce(list_max(map_values(histogram(chunk))), 0)::BIGINT AS largest_chunk
FROM kept
GROUP BY ALL
