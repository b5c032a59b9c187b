-- uses: column_counts, stored
WITH contents AS (
    SELECT 'companies' AS table_name, count(*) AS different
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, ingestion_timestamp) FROM companies)
    UNION ALL SELECT 'contacts', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, ingestion_timestamp) FROM contacts)
    UNION ALL SELECT 'tickets', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, ingestion_timestamp) FROM tickets)
    UNION ALL SELECT 'time_entries', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, ingestion_timestamp) FROM time_entries)
), ids AS (
    SELECT table_name, count(DISTINCT id) AS ids, count(DISTINCT (tenant_id, id)) AS entities
    FROM stored GROUP BY ALL
)
SELECT table_name, column_name, row_count - filled_rows AS null_count, row_count,
       count(*) OVER (PARTITION BY table_name)::INT AS column_count,
       row_count - different AS duplicate_rows,
       coalesce(ids, 0) AS unique_ids, coalesce(entities, 0) AS unique_entities
FROM column_counts JOIN contents USING (table_name) LEFT JOIN ids i USING (table_name)
