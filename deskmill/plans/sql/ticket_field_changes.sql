-- uses: ticket_versions
SELECT tenant_id, id, last_updated AS changed_at, field_name,
       lag(new_value) OVER field AS old_value, new_value, last_updated_by AS changed_by
FROM ticket_versions
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (
    summary, status, priority, company_id, contact_id, board_id, team_id, owner_id))
WINDOW field AS (PARTITION BY tenant_id, id, field_name ORDER BY last_updated)
QUALIFY row_number() OVER field > 1 AND old_value IS DISTINCT FROM new_value
