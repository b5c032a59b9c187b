-- uses: raw_rows
SELECT tenant_id, service, endpoint, count(*) AS file_count, sum(size)::BIGINT AS record_count,
       first(file_key ORDER BY fetched DESC, file_key DESC) AS latest_file,
       max(fetched) AS latest_time, count(*) FILTER (recent) AS recent_files,
       coalesce(sum(size) FILTER (recent), 0)::BIGINT AS recent_records
FROM (
    SELECT tenant_id, service, endpoint, file_key, count(*) AS size, max(fetched_at) AS fetched,
           max(fetched_at) > '2025-06-28 00:00:00+00' AS recent
    FROM raw_rows GROUP BY ALL
)
GROUP BY ALL
