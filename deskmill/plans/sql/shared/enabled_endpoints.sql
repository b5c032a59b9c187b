SELECT tenant_id, service, lookback_days, chunk_size_days, entry.path AS endpoint,
       coalesce(nullif(entry.table_name, ''), nullif(entry.canonical_table, ''),
                string_split(entry.path, '/')[-1]) AS table_name,
       entry.sync_minutes AS sync_minutes, entry.last_updated AS watermark,
       CASE WHEN entry.last_updated IS NULL THEN 'full' ELSE 'incremental' END AS sync_mode
FROM (SELECT *, unnest(endpoints) AS entry FROM tenant_services WHERE enabled)
WHERE entry.enabled
