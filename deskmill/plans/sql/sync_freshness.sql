-- uses: stored
SELECT tenant_id, table_name,
       trunc((epoch_us(TIMESTAMP '2025-07-01') - epoch_us(newest)) / 1e6)::BIGINT
           AS data_age_seconds,
       last_sync,
       (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(last_sync)) / 6e7 AS sync_age_minutes,
       if(table_name IN ('tickets', 'time_entries'), 15, 60) AS target_minutes,
       coalesce(sync_age_minutes < target_minutes, false) AS is_fresh
FROM (SELECT tenant_id, table_name, max(last_updated) AS newest FROM stored GROUP BY ALL)
LEFT JOIN (
    SELECT tenant_id, table_name, max(ended_at) AS last_sync
    FROM chunk_results WHERE status = 'completed' GROUP BY ALL
) USING (tenant_id, table_name)
