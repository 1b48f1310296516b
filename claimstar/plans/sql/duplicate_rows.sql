-- Fact rows repeating an earlier row over every column but claim_id.
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates FROM (
    SELECT count(*) AS n FROM fact
    GROUP BY doctor_id, procedure_id, hospital_id, department_id, total_beneficiaries, total_services,
             billed_amount, allowed_amount, paid_amount, standardized_amount, place_of_service
)
