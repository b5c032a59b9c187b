WITH chosen AS (
    SELECT *, regexp_extract(string_split(file_key, '/')[-1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
               AS stamp
    FROM raw_records
    QUALIFY stamp = max(stamp) OVER (PARTITION BY tenant_id, service, endpoint)
)
SELECT tenant_id, service, endpoint, if(stamp = '', 'unknown', stamp) AS batch,
       count(DISTINCT file_key) OVER (PARTITION BY tenant_id, service, endpoint) AS batch_files,
       file_key, if(lower(file_key) LIKE '%.parquet', 'parquet', 'json') AS file_format,
       record_seq, payload
FROM chosen
