-- NULL values per column of the written fact.
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (
    SELECT
        count_if(claim_id IS NULL) AS claim_id, count_if(doctor_id IS NULL) AS doctor_id,
        count_if(procedure_id IS NULL) AS procedure_id, count_if(hospital_id IS NULL) AS hospital_id,
        count_if(department_id IS NULL) AS department_id,
        count_if(total_beneficiaries IS NULL) AS total_beneficiaries,
        count_if(total_services IS NULL) AS total_services, count_if(billed_amount IS NULL) AS billed_amount,
        count_if(allowed_amount IS NULL) AS allowed_amount, count_if(paid_amount IS NULL) AS paid_amount,
        count_if(standardized_amount IS NULL) AS standardized_amount,
        count_if(place_of_service IS NULL) AS place_of_service
    FROM fact
) UNPIVOT (nulls FOR column_name IN (claim_id, doctor_id, procedure_id, hospital_id, department_id,
    total_beneficiaries, total_services, billed_amount, allowed_amount, paid_amount, standardized_amount,
    place_of_service))
