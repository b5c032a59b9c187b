-- uses: live
WITH windows AS (
    SELECT table_name, tenant_id, n::INT AS chunk_number,
           TIMESTAMPTZ '2023-07-02 00:00:00+00' + to_hours(720 * (n - 1)) AS window_start,
           least(window_start + to_hours(720), '2025-07-01 00:00:00+00') AS window_end
    FROM (
        SELECT DISTINCT table_name, tenant_id, unnest(generate_series(1, 25)) AS n
        FROM stored WHERE table_name IN ('tickets', 'time_entries')
    )
), counted AS (
    SELECT w.*, count(l.id) AS record_count
    FROM windows w
    LEFT JOIN live l ON l.table_name = w.table_name AND l.tenant_id = w.tenant_id
        AND dated >= window_start AND dated < window_end
    GROUP BY ALL
)
SELECT *, greatest(
    coalesce(min(chunk_number) FILTER (record_count > 0) OVER (own ORDER BY chunk_number DESC), 26)
    - coalesce(max(chunk_number) FILTER (record_count > 0) OVER (own ORDER BY chunk_number), 0)
    - 1, 0)::INT AS gap_length
FROM counted
WINDOW own AS (PARTITION BY table_name, tenant_id)
