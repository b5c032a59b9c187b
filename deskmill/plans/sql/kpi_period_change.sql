-- uses: live_tickets, live_time_entries
WITH facts AS (
    SELECT tenant_id, 'tickets_created' AS kpi, created_date AS moment, 1::DOUBLE AS amount
    FROM live_tickets
    UNION ALL SELECT tenant_id, 'tickets_closed', closed_date, 1 FROM live_tickets
    UNION ALL SELECT tenant_id, 'hours_logged', time_start, actual_hours FROM live_time_entries
    UNION ALL
    SELECT tenant_id, unnest(['tickets_created', 'tickets_closed', 'hours_logged']), NULL, NULL
    FROM (SELECT tenant_id FROM tickets UNION SELECT tenant_id FROM time_entries)
), cards AS (
    SELECT tenant_id, kpi,
           round(coalesce(sum(amount) FILTER (dated BETWEEN '2025-06-01' AND '2025-06-30'), 0), 2)
               AS current_value,
           round(coalesce(sum(amount) FILTER (dated BETWEEN '2025-05-02' AND '2025-05-31'), 0), 2)
               AS previous_value
    FROM (SELECT *, (moment AT TIME ZONE 'UTC')::DATE AS dated FROM facts)
    GROUP BY ALL
)
SELECT *, 100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct,
       CASE WHEN current_value > previous_value THEN 'increase'
            WHEN current_value < previous_value THEN 'decrease' ELSE 'neutral' END AS change_type,
       rtrim(rtrim(format('{:,.2f}', current_value), '0'), '.') AS display
FROM cards
