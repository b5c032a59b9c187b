-- uses: records, stored
WITH mapped AS (
    SELECT tenant_id, canonical_table AS table_name, id, accepted,
           accepted AND EXISTS (
               FROM stored s
               WHERE s.table_name = r.canonical_table AND s.tenant_id = r.tenant_id AND s.id = r.id
           ) AS is_stored
    FROM records r WHERE canonical_table IS NOT NULL
), scores AS (
    SELECT tenant_id, table_name, count(DISTINCT id) AS raw_ids,
           count(DISTINCT id) FILTER (accepted) AS canonical_ids,
           count(DISTINCT id) FILTER (is_stored) AS warehouse_ids,
           CASE WHEN raw_ids = 0 THEN 1 WHEN canonical_ids = 0 THEN 0
                ELSE least(canonical_ids / raw_ids, warehouse_ids / canonical_ids)
           END AS integrity_score
    FROM (
        SELECT DISTINCT tenant_id,
               unnest(['companies', 'contacts', 'tickets', 'time_entries']) AS table_name
        FROM mapped
    ) LEFT JOIN mapped USING (tenant_id, table_name)
    GROUP BY tenant_id, table_name
)
SELECT *, avg(integrity_score) OVER (PARTITION BY tenant_id) AS tenant_score,
       round(tenant_score, 9) > 0.95 AS passed
FROM scores
