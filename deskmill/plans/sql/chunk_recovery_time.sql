-- uses: attempts
WITH recoveries AS (
    SELECT f.chunk_id, (epoch_us(r.ended_at) - epoch_us(f.ended_at)) / 1e6 AS took
    FROM attempts f
    LEFT JOIN attempts r
        ON r.chunk_id = f.chunk_id AND r.attempt > f.attempt AND r.status = 'completed'
    WHERE f.status = 'failed'
    QUALIFY row_number() OVER (PARTITION BY f.chunk_id ORDER BY f.attempt, r.attempt) = 1
), owners AS (
    SELECT chunk_id, coalesce(arg_max(tenant_id, attempt), 'unknown') AS tenant_id
    FROM attempts GROUP BY chunk_id
)
SELECT tenant_id, count(*) AS failed_chunks, count(took) AS recovered_chunks,
       100 * count(took) / count(*) AS recovery_pct,
       avg(took) AS mean_recovery_seconds, max(took) AS max_recovery_seconds
FROM recoveries JOIN owners USING (chunk_id)
GROUP BY tenant_id
