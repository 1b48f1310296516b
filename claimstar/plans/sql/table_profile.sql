-- Column names, positions, types and non-NULL counts of the written fact.
, counts AS (
    SELECT column_name, CAST(non_null AS BIGINT) AS non_null FROM (
        SELECT
            count(claim_id) AS claim_id, count(doctor_id) AS doctor_id, count(procedure_id) AS procedure_id,
            count(hospital_id) AS hospital_id, count(department_id) AS department_id,
            count(total_beneficiaries) AS total_beneficiaries, count(total_services) AS total_services,
            count(billed_amount) AS billed_amount, count(allowed_amount) AS allowed_amount,
            count(paid_amount) AS paid_amount, count(standardized_amount) AS standardized_amount,
            count(place_of_service) AS place_of_service
        FROM fact
    ) UNPIVOT (non_null FOR column_name IN (claim_id, doctor_id, procedure_id, hospital_id, department_id,
        total_beneficiaries, total_services, billed_amount, allowed_amount, paid_amount, standardized_amount,
        place_of_service))
), declared(column_name, position, data_type) AS (
    VALUES ('claim_id', 1, 'bigint'), ('doctor_id', 2, 'bigint'), ('procedure_id', 3, 'bigint'),
           ('hospital_id', 4, 'bigint'), ('department_id', 5, 'bigint'), ('total_beneficiaries', 6, 'int'),
           ('total_services', 7, 'int'), ('billed_amount', 8, 'decimal(12,2)'),
           ('allowed_amount', 9, 'decimal(12,2)'), ('paid_amount', 10, 'decimal(12,2)'),
           ('standardized_amount', 11, 'decimal(12,2)'), ('place_of_service', 12, 'string')
)
SELECT d.column_name, CAST(d.position AS INTEGER) AS position, d.data_type, c.non_null,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS total_rows, CAST(12 AS INTEGER) AS total_columns
FROM declared d JOIN counts c USING (column_name)
