-- Removed and undecidable fact rows with the rule outcomes.
SELECT d.npi_number, p.hcpcs_code, f.place_of_service, f.total_services, f.billed_amount, f.allowed_amount,
       f.paid_amount,
       CASE WHEN f.paid_amount > f.billed_amount OR f.allowed_amount > f.billed_amount THEN 'removed'
            ELSE 'undecidable' END AS outcome,
       f.paid_amount > f.billed_amount AS paid_over_billed,
       f.allowed_amount > f.billed_amount AS allowed_over_billed
FROM fact f JOIN doctors d USING (doctor_id) JOIN procedures p USING (procedure_id)
WHERE (f.paid_amount <= f.billed_amount AND f.allowed_amount <= f.billed_amount) IS NOT TRUE
