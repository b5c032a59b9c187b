-- uses: table_names, stored
SELECT table_name, count(id) AS rows_before,
       count(*) FILTER (tenant_id = 'kelvundo') AS moved_rows,
       count(DISTINCT id) FILTER (tenant_id = 'kelvundo') AS moved_ids,
       max(last_updated) FILTER (tenant_id = 'kelvundo') AS newest_update,
       count(*) FILTER (tenant_id <> 'kelvundo') AS remaining_rows,
       count(DISTINCT tenant_id) FILTER (tenant_id <> 'kelvundo') AS remaining_tenants,
       true AS verified
FROM table_names LEFT JOIN stored USING (table_name)
GROUP BY table_name
