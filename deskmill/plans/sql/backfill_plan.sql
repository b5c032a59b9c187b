-- uses: enabled_endpoints
WITH settings AS (
    SELECT tenant_id, service, endpoint, table_name,
           service || '/' || table_name IN (
               'psa/contacts', 'psa/companies', 'psa/members', 'itsm/contacts', 'itsm/user_groups',
               'crm/contacts', 'crm/companies', 'crm/users') AS master_data,
           CASE WHEN lookback_days > 0 THEN lookback_days WHEN service = 'itsm' THEN 365
                WHEN service = 'crm' THEN 1095 ELSE 730 END AS back,
           CASE WHEN chunk_size_days > 0 THEN chunk_size_days WHEN service = 'itsm' THEN 14
                WHEN service = 'crm' THEN 7 ELSE 30 END AS size,
           if(master_data, 1, ceil(back / size))::INT AS total_chunks,
           if(master_data, NULL, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS until
    FROM enabled_endpoints
)
SELECT tenant_id, service, endpoint, table_name, master_data, back AS lookback_days,
       size AS chunk_size_days, n::INT AS chunk_number, total_chunks,
       until - to_hours(24 * (back - (n - 1) * size)) AS window_start,
       until - to_hours(24 * greatest(back - n * size, 0)) AS window_end
FROM (SELECT *, unnest(generate_series(1, total_chunks)) AS n FROM settings)
