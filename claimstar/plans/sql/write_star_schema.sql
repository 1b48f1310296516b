-- Declared column names, order and types of the six written tables.
SELECT tbl, CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
    ('dim_doctors', 1, 'doctor_id', 'bigint'), ('dim_doctors', 2, 'npi_number', 'bigint'),
    ('dim_doctors', 3, 'first_name', 'string'), ('dim_doctors', 4, 'last_name', 'string'),
    ('dim_doctors', 5, 'specialty', 'string'), ('dim_doctors', 6, 'gender', 'string'),
    ('dim_doctors', 7, 'credentials', 'string'), ('dim_doctors', 8, 'city', 'string'),
    ('dim_doctors', 9, 'state', 'string'), ('dim_doctors', 10, 'entity_type', 'string'),
    ('dim_procedures', 1, 'procedure_id', 'bigint'), ('dim_procedures', 2, 'hcpcs_code', 'string'),
    ('dim_procedures', 3, 'description', 'string'), ('dim_procedures', 4, 'category', 'string'),
    ('dim_procedures', 5, 'avg_medicare_payment', 'decimal(12,2)'),
    ('dim_departments', 1, 'department_id', 'bigint'), ('dim_departments', 2, 'department_name', 'string'),
    ('dim_departments', 3, 'department_type', 'string'), ('dim_departments', 4, 'floor', 'int'),
    ('dim_hospitals', 1, 'hospital_id', 'bigint'), ('dim_hospitals', 2, 'hospital_name', 'string'),
    ('dim_hospitals', 3, 'address', 'string'), ('dim_hospitals', 4, 'city', 'string'),
    ('dim_hospitals', 5, 'state', 'string'), ('dim_hospitals', 6, 'compliance_status', 'string'),
    ('dim_diagnoses', 1, 'diagnosis_id', 'bigint'), ('dim_diagnoses', 2, 'icd10_code', 'string'),
    ('dim_diagnoses', 3, 'description', 'string'), ('dim_diagnoses', 4, 'category', 'string'),
    ('fact_claims', 1, 'claim_id', 'bigint'), ('fact_claims', 2, 'doctor_id', 'bigint'),
    ('fact_claims', 3, 'procedure_id', 'bigint'), ('fact_claims', 4, 'hospital_id', 'bigint'),
    ('fact_claims', 5, 'department_id', 'bigint'), ('fact_claims', 6, 'total_beneficiaries', 'int'),
    ('fact_claims', 7, 'total_services', 'int'), ('fact_claims', 8, 'billed_amount', 'decimal(12,2)'),
    ('fact_claims', 9, 'allowed_amount', 'decimal(12,2)'), ('fact_claims', 10, 'paid_amount', 'decimal(12,2)'),
    ('fact_claims', 11, 'standardized_amount', 'decimal(12,2)'), ('fact_claims', 12, 'place_of_service', 'string')
) AS t(tbl, position, column_name, data_type)
-- The model's CTEs above are unused here; the written schema is the declared one.
