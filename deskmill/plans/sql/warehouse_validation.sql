-- uses: stored
SELECT table_name, tenant_id, if(table_name = 'tickets', 'type_2', 'type_1') AS scd_type,
       count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
       count(DISTINCT id) FILTER (claims > 1) AS duplicate_keys,
       current_rows - count(DISTINCT id) FILTER (is_current) AS surplus_rows,
       count(*) FILTER (NOT is_current AND expiration_date IS NULL) AS undated_history,
       duplicate_keys = 0 AND undated_history = 0 AS passed
FROM (
    SELECT *, sum(is_current::INT) OVER (PARTITION BY table_name, tenant_id, id) AS claims
    FROM stored
)
GROUP BY table_name, tenant_id
