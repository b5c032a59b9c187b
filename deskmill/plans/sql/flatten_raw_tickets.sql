SELECT record_seq, tenant_id, file_key, fetched_at, id, summary, initialdescription,
       status.id AS status__id, status.name AS status__name,
       priority.id AS priority__id, priority.name AS priority__name,
       severity, impact, urgency,
       company.id AS company__id, company.name AS company__name,
       contact.id AS contact__id, contact.name AS contact__name,
       board.id AS board__id, board.name AS board__name,
       type.id AS type__id, type.name AS type__name,
       subtype.id AS subtype__id, subtype.name AS subtype__name,
       item.id AS item__id, item.name AS item__name,
       team.id AS team__id, team.name AS team__name,
       owner.id AS owner__id, owner.name AS owner__name,
       enteredby, dateentered, requireddate, budgethours, actualhours, approved, closeddate,
       closedby, CASE WHEN len(tags) > 0 THEN to_json(tags)::VARCHAR END AS tags,
       _info.lastupdated AS _info__lastupdated, _info.updatedby AS _info__updatedby
FROM raw_tickets
