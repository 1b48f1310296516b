-- Cleaned rows billed exactly at the placeholder amount 99,999.99.
SELECT d.npi_number, p.hcpcs_code, c.place_of_service, c.total_services, c.billed_amount, c.allowed_amount,
       c.paid_amount
FROM clean c JOIN doctors d USING (doctor_id) JOIN procedures p USING (procedure_id)
WHERE c.billed_amount = CAST('99999.99' AS DECIMAL(12, 2))
