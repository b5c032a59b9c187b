-- uses: ticket_versions
WITH starts AS (
    SELECT * FROM ticket_versions
    WINDOW ticket AS (PARTITION BY tenant_id, id ORDER BY last_updated)
    QUALIFY row_number() OVER ticket = 1 OR status IS DISTINCT FROM lag(status) OVER ticket
), stays AS (
    SELECT tenant_id, status,
           (epoch_us(lead(last_updated) OVER (PARTITION BY tenant_id, id ORDER BY last_updated))
            - epoch_us(last_updated)) / 3600e6 AS lasted
    FROM starts
)
SELECT tenant_id, status, count(lasted) AS finished_stays, count(*) - count(lasted) AS open_stays,
       sum(lasted) AS total_hours, avg(lasted) AS avg_hours, max(lasted) AS max_hours
FROM stays
GROUP BY ALL
