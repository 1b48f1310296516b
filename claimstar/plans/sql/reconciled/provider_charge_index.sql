-- Billed dollars of each provider against the median charge of every service.
, counted AS (
    SELECT * FROM fact WHERE billed_amount IS NOT NULL AND total_services > 0
),
running AS (
    SELECT procedure_id, place_of_service, billed_amount,
           sum(total_services) OVER (PARTITION BY procedure_id, place_of_service ORDER BY billed_amount) AS services_to_here,
           sum(total_services) OVER (PARTITION BY procedure_id, place_of_service) AS all_services
    FROM counted
),
usual AS (
    SELECT procedure_id, place_of_service, min(billed_amount) AS charge
    FROM running WHERE 2 * services_to_here >= all_services GROUP BY ALL
)
SELECT d.npi_number, d.specialty, CAST(sum(total_services) AS BIGINT) AS services,
       CAST(sum(billed_amount * total_services) AS DECIMAL(38, 2)) AS total_billed,
       CAST(sum(charge * total_services) AS DECIMAL(38, 2)) AS usual_billed,
       CAST(sum(billed_amount * total_services) AS DOUBLE) / nullif(CAST(sum(charge * total_services) AS DOUBLE), 0) AS charge_index
FROM counted c JOIN usual u ON c.procedure_id = u.procedure_id AND c.place_of_service IS NOT DISTINCT FROM u.place_of_service
JOIN doctors d USING (doctor_id)
GROUP BY d.doctor_id, d.npi_number, d.specialty
