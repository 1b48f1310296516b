-- Billed dollars of valid claims: paid, denied, reduced by price or left to the patient.
SELECT f.place_of_service, dp.department_type, p.category, count(*) AS claims,
       CAST(sum(billed_amount * total_services) AS DECIMAL(38, 2)) AS total_billed,
       CAST(sum(paid_amount * total_services) AS DECIMAL(38, 2)) AS total_paid,
       CAST(sum(CASE WHEN paid_amount = 0 THEN billed_amount * total_services ELSE 0 END) AS DECIMAL(38, 2)) AS denied,
       CAST(sum(CASE WHEN paid_amount <> 0 THEN (billed_amount - allowed_amount) * total_services ELSE 0 END) AS DECIMAL(38, 2))
           AS price_reduction,
       CAST(sum(CASE WHEN paid_amount <> 0 THEN (allowed_amount - paid_amount) * total_services ELSE 0 END) AS DECIMAL(38, 2))
           AS patient_share
FROM clean f JOIN procedures p USING (procedure_id) JOIN departments dp USING (department_id)
WHERE total_services IS NOT NULL
GROUP BY ALL
