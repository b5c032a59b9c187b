-- uses: records
SELECT tenant_id, service, endpoint, file_key, max(fetched_at) AS file_time,
       max(canonical_table) AS mapped_table, count(*) AS raw_rows,
       count(*) FILTER (accepted AND canonical_table IS NOT NULL) AS written_rows,
       if(mapped_table IS NULL, 0, raw_rows - written_rows) AS rejected_rows,
       max(last_updated) FILTER (accepted AND canonical_table IS NOT NULL) AS newest_update,
       CASE WHEN mapped_table IS NULL THEN 'unmapped'
            WHEN written_rows > 0 THEN 'written' ELSE 'rejected' END AS outcome
FROM records
GROUP BY tenant_id, service, endpoint, file_key
HAVING file_time > '2025-06-28 00:00:00+00'
