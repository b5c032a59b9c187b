-- Each chunk attempt once; is_final marks a chunk's highest.
SELECT *, attempt = max(attempt) OVER (PARTITION BY chunk_id) AS is_final,
       sum(coalesce(records_processed, 0)) OVER (PARTITION BY chunk_id)::BIGINT AS chunk_records
FROM (SELECT DISTINCT * FROM chunk_results)
