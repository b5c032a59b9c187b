SELECT DISTINCT record_seq, tenant_id, id,
       coalesce(id <> '' AND summary <> '', false) AS is_valid,
       list_where(['id', 'summary', 'status', 'priority'], list_transform(
           [id, summary, status.name, priority.name],
           lambda v: coalesce(trim(v, ' '), '') = '')) AS empty_fields,
       1 - len(empty_fields) / 4 AS completeness_score,
       list_where(['dateentered', 'requireddate', 'closeddate', 'lastupdated'], list_transform(
           [dateentered, requireddate, closeddate, _info.lastupdated],
           lambda v: v IS NOT NULL AND NOT (try_cast(v AS TIMESTAMPTZ) IS NOT NULL
               AND regexp_full_match(v, '\d{4}-\d\d-\d\d'
                   || '([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')))) AS bad_dates,
       1 - len(bad_dates) / 4 AS date_accuracy
FROM raw_tickets
