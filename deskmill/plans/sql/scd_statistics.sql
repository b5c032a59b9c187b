SELECT if(grouping(tenant_id) = 1, 'total', 'tenant') AS breakdown, tenant_id,
       NULL::INT AS record_version, count(*) AS total_records,
       count(*) FILTER (is_current) AS current_records,
       count(*) FILTER (NOT is_current) AS historical_records
FROM tickets GROUP BY ROLLUP (tenant_id)
UNION ALL
SELECT 'version', NULL, record_version, count(*), count(*), 0
FROM tickets WHERE is_current GROUP BY record_version
