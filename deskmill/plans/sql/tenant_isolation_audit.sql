-- uses: stored
SELECT table_name, tenant_id, count(*) AS own_rows,
       (sum(count(*)) OVER (PARTITION BY table_name) - count(*))::BIGINT AS other_rows,
       count(*) OVER (PARTITION BY table_name) AS distinct_tenants,
       tenant_id IN (SELECT tenant_id FROM tenant_services) AS is_registered,
       count(DISTINCT id) FILTER (users > 1) AS shared_ids,
       count(*) FILTER (is_foreign) AS foreign_references
FROM (
    SELECT *, count(DISTINCT tenant_id) OVER (PARTITION BY table_name, id) AS users,
           company_id IN (SELECT id FROM companies) AND NOT EXISTS (
               FROM companies c WHERE c.tenant_id = s.tenant_id AND c.id = s.company_id
           ) AS is_foreign
    FROM stored s
)
GROUP BY table_name, tenant_id
