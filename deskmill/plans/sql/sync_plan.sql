-- uses: enabled_endpoints
SELECT tenant_id, service, endpoint, table_name,
       (SELECT min(canonical_table) FROM field_mappings m
        WHERE m.service = e.service AND m.endpoint = e.endpoint) AS mapped_table,
       (SELECT list(service ORDER BY service) FROM tenant_services s
        WHERE s.tenant_id = e.tenant_id AND s.enabled) AS enabled_services,
       watermark, sync_mode, watermark + to_minutes(sync_minutes) AS due_at,
       due_at IS NULL OR due_at <= '2025-07-01 00:00:00+00' AS is_due
FROM enabled_endpoints e
