-- Filled rows per column of the four warehouse tables.
SELECT table_name, column_name, filled_rows,
       max(filled_rows) OVER (PARTITION BY table_name) AS row_count
FROM (
    UNPIVOT (
        SELECT 'companies' AS table_name, count(COLUMNS(*)) FROM companies
        UNION ALL BY NAME SELECT 'contacts' AS table_name, count(COLUMNS(*)) FROM contacts
        UNION ALL BY NAME SELECT 'tickets' AS table_name, count(COLUMNS(*)) FROM tickets
        UNION ALL BY NAME SELECT 'time_entries' AS table_name, count(COLUMNS(*)) FROM time_entries
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled_rows
)
