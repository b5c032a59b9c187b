-- The accepted raw rows of tickets with their canonical fields.
-- uses: records
SELECT tenant_id, record_seq, service AS source_system, fetched_at, id,
       texts['ticket_number'] AS ticket_number,
       texts['summary'] AS summary,
       texts['description'] AS description,
       texts['status'] AS status,
       texts['priority'] AS priority,
       texts['severity'] AS severity,
       texts['impact'] AS impact,
       texts['urgency'] AS urgency,
       texts['company_id'] AS company_id,
       texts['company_name'] AS company_name,
       texts['contact_id'] AS contact_id,
       texts['contact_name'] AS contact_name,
       texts['board_id'] AS board_id,
       texts['board_name'] AS board_name,
       texts['type_id'] AS type_id,
       texts['type_name'] AS type_name,
       texts['subtype_id'] AS subtype_id,
       texts['subtype_name'] AS subtype_name,
       texts['item_id'] AS item_id,
       texts['item_name'] AS item_name,
       texts['team_id'] AS team_id,
       texts['team_name'] AS team_name,
       texts['owner_id'] AS owner_id,
       texts['owner_name'] AS owner_name,
       texts['created_by'] AS created_by,
       times['created_date'] AS created_date,
       times['required_date'] AS required_date,
       numbers['budget_hours'] AS budget_hours,
       numbers['actual_hours'] AS actual_hours,
       flags['approved'] AS approved,
       times['closed_date'] AS closed_date,
       texts['closed_by'] AS closed_by,
       times['last_updated'] AS last_updated,
       texts['last_updated_by'] AS last_updated_by
FROM records
WHERE canonical_table = 'tickets' AND accepted
