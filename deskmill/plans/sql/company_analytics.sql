-- uses: mapped_companies
SELECT tenant_id, count(*) AS total_companies,
       count(*) FILTER (status = 'Active') AS active_companies,
       avg(number_of_employees) AS avg_employees, sum(annual_revenue) AS total_revenue
FROM (
    SELECT * FROM mapped_companies WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, id ORDER BY last_updated DESC, record_seq DESC) = 1
)
WHERE last_updated BETWEEN '2025-01-01 00:00:00+00' AND '2025-07-01 00:00:00+00'
GROUP BY tenant_id
