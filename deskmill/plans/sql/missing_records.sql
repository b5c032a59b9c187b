-- uses: records, stored
SELECT table_name, tenant_id, id,
       CASE WHEN stored_last_updated IS NULL THEN 'missing'
            WHEN raw_last_updated > stored_last_updated THEN 'stale' END AS problem,
       raw_last_updated, stored_last_updated, first_fetched
FROM (
    SELECT canonical_table AS table_name, tenant_id, id, max(last_updated) AS raw_last_updated,
           min(fetched_at) AS first_fetched
    FROM records WHERE loadable GROUP BY ALL
)
LEFT JOIN (
    SELECT table_name, tenant_id, id, max(last_updated) AS stored_last_updated
    FROM stored GROUP BY ALL
) USING (table_name, tenant_id, id)
WHERE problem IS NOT NULL
