-- The largest provider's and city's share of payments per state and department.
, paid AS (
    SELECT lower(d.state) AS st, lower(d.city) AS town, f.doctor_id, unnest([dp.department_type, 'All']) AS department_type,
           paid_amount * total_services AS paid
    FROM fact f JOIN doctors d USING (doctor_id) JOIN departments dp USING (department_id)
    WHERE paid_amount IS NOT NULL AND total_services IS NOT NULL
),
by_provider AS (
    SELECT st, department_type, doctor_id, sum(paid) AS paid FROM paid GROUP BY ALL
),
by_city AS (
    SELECT st, department_type, town, sum(paid) AS paid FROM paid GROUP BY ALL
),
top_city AS (
    SELECT st, department_type, max(paid) AS top_city FROM by_city GROUP BY ALL
),
top_provider AS (
    SELECT st, department_type, count(*) AS providers, sum(paid) AS total, max(paid) AS top_provider FROM by_provider GROUP BY ALL
)
SELECT (SELECT max(state) FROM doctors WHERE lower(state) = p.st) AS state, p.department_type, p.providers,
       CAST(p.total AS DECIMAL(38, 2)) AS total_paid,
       CAST(p.top_provider AS DOUBLE) / nullif(CAST(p.total AS DOUBLE), 0) AS top_provider_share,
       CAST(c.top_city AS DOUBLE) / nullif(CAST(p.total AS DOUBLE), 0) AS top_city_share
FROM top_provider p JOIN top_city c ON p.department_type = c.department_type AND p.st IS NOT DISTINCT FROM c.st
