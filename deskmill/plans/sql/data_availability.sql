WITH syncs AS (
    SELECT tenant_id, table_name, status,
           (epoch_us(ended_at) - epoch_us(TIMESTAMP '2025-06-24')) / 1e6 AS begins,
           begins + CASE WHEN table_name IN ('tickets', 'time_entries') THEN 900
                         WHEN table_name IN ('companies', 'contacts') THEN 3600
                         ELSE 14400 END AS ends
    FROM chunk_results WHERE tenant_id IS NOT NULL AND table_name IS NOT NULL
), gaps AS (
    SELECT tenant_id, table_name, greatest(0, begins - greatest(0, max(ends) OVER (
               PARTITION BY tenant_id, table_name ORDER BY begins
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS stale
    FROM (
        SELECT tenant_id, table_name, begins, ends
        FROM syncs WHERE status = 'completed' AND begins < 604800
        UNION SELECT tenant_id, table_name, 604800, 604800 FROM syncs
    )
)
SELECT tenant_id, table_name, 604800 - sum(stale) AS fresh_seconds,
       100 * fresh_seconds / 604800 AS availability_pct, max(stale) AS longest_stale_seconds,
       availability_pct >= 99.9 AS meets_target
FROM gaps
GROUP BY tenant_id, table_name
