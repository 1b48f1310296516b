-- Every fact row paid above its billed amount, with provider and procedure codes.
SELECT d.npi_number, p.hcpcs_code, f.place_of_service, f.total_services, f.billed_amount, f.allowed_amount,
       f.paid_amount
FROM fact f JOIN doctors d USING (doctor_id) JOIN procedures p USING (procedure_id)
WHERE f.paid_amount > f.billed_amount
