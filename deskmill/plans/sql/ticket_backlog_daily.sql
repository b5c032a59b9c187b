WITH days AS (
    SELECT tenant_id, DATE '2025-04-03' + unnest(range(90))::INT AS snapshot_day
    FROM (SELECT DISTINCT tenant_id FROM tickets)
), ruling AS (
    SELECT d.tenant_id, snapshot_day, id, status IS DISTINCT FROM 'Closed' AS is_open,
           required_date < moment AS is_due
    FROM (SELECT *, snapshot_day::TIMESTAMP AT TIME ZONE 'UTC' AS moment FROM days) d
    LEFT JOIN tickets t ON t.tenant_id = d.tenant_id AND effective_date <= moment
        AND (expiration_date IS NULL OR expiration_date > moment)
    QUALIFY row_number() OVER (
        PARTITION BY d.tenant_id, snapshot_day, id ORDER BY effective_date DESC, row_seq DESC) = 1
)
SELECT tenant_id, snapshot_day, count(id) AS known_tickets,
       count(id) FILTER (is_open) AS open_tickets,
       count(id) FILTER (is_open AND is_due) AS overdue_tickets
FROM ruling
GROUP BY ALL
