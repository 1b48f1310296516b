-- Declared key, unique, not-null, foreign-key and width rules, and dropped service lines.
SELECT 'dim_doctors' AS table_name, 'primary_key:doctor_id' AS rule, CAST(count_if(doctor_id IS NULL) + count(*) - count(DISTINCT doctor_id) AS BIGINT) AS violations FROM doctors
UNION ALL SELECT 'dim_doctors', 'unique:npi_number', CAST(count(npi_number) - count(DISTINCT npi_number) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:first_name', CAST(count_if(length(first_name) > 100) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:last_name', CAST(count_if(length(last_name) > 100) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:specialty', CAST(count_if(length(specialty) > 150) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:credentials', CAST(count_if(length(credentials) > 50) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:city', CAST(count_if(length(city) > 100) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:state', CAST(count_if(length(state) > 2) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_doctors', 'width:entity_type', CAST(count_if(length(entity_type) > 20) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_procedures' AS table_name, 'primary_key:procedure_id' AS rule, CAST(count_if(procedure_id IS NULL) + count(*) - count(DISTINCT procedure_id) AS BIGINT) AS violations FROM procedures
UNION ALL SELECT 'dim_procedures', 'unique:hcpcs_code', CAST(count(hcpcs_code) - count(DISTINCT lower(hcpcs_code)) AS BIGINT) FROM procedures
UNION ALL SELECT 'dim_procedures', 'width:hcpcs_code', CAST(count_if(length(hcpcs_code) > 10) AS BIGINT) FROM procedures
UNION ALL SELECT 'dim_procedures', 'width:description', CAST(count_if(length(description) > 500) AS BIGINT) FROM procedures
UNION ALL SELECT 'dim_procedures', 'width:category', CAST(count_if(length(category) > 150) AS BIGINT) FROM procedures
UNION ALL SELECT 'dim_departments' AS table_name, 'primary_key:department_id' AS rule, CAST(count_if(department_id IS NULL) + count(*) - count(DISTINCT department_id) AS BIGINT) AS violations FROM departments
UNION ALL SELECT 'dim_departments', 'not_null:department_name', CAST(count_if(department_name IS NULL) AS BIGINT) FROM departments
UNION ALL SELECT 'dim_departments', 'width:department_name', CAST(count_if(length(department_name) > 100) AS BIGINT) FROM departments
UNION ALL SELECT 'dim_departments', 'width:department_type', CAST(count_if(length(department_type) > 50) AS BIGINT) FROM departments
UNION ALL SELECT 'dim_hospitals' AS table_name, 'primary_key:hospital_id' AS rule, CAST(count_if(hospital_id IS NULL) + count(*) - count(DISTINCT hospital_id) AS BIGINT) AS violations FROM hospitals
UNION ALL SELECT 'dim_hospitals', 'not_null:hospital_name', CAST(count_if(hospital_name IS NULL) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_hospitals', 'width:hospital_name', CAST(count_if(length(hospital_name) > 255) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_hospitals', 'width:address', CAST(count_if(length(address) > 255) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_hospitals', 'width:city', CAST(count_if(length(city) > 100) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_hospitals', 'width:state', CAST(count_if(length(state) > 2) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_hospitals', 'width:compliance_status', CAST(count_if(length(compliance_status) > 100) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_diagnoses' AS table_name, 'primary_key:diagnosis_id' AS rule, CAST(count_if(diagnosis_id IS NULL) + count(*) - count(DISTINCT diagnosis_id) AS BIGINT) AS violations FROM diagnoses
UNION ALL SELECT 'dim_diagnoses', 'unique:icd10_code', CAST(count(icd10_code) - count(DISTINCT lower(icd10_code)) AS BIGINT) FROM diagnoses
UNION ALL SELECT 'dim_diagnoses', 'width:icd10_code', CAST(count_if(length(icd10_code) > 10) AS BIGINT) FROM diagnoses
UNION ALL SELECT 'dim_diagnoses', 'width:description', CAST(count_if(length(description) > 500) AS BIGINT) FROM diagnoses
UNION ALL SELECT 'dim_diagnoses', 'width:category', CAST(count_if(length(category) > 150) AS BIGINT) FROM diagnoses
UNION ALL SELECT 'fact_claims' AS table_name, 'primary_key:claim_id' AS rule, CAST(count_if(claim_id IS NULL) + count(*) - count(DISTINCT claim_id) AS BIGINT) AS violations FROM fact
UNION ALL SELECT 'fact_claims', 'width:place_of_service', CAST(count_if(length(place_of_service) > 5) AS BIGINT) FROM fact
UNION ALL SELECT 'fact_claims', 'foreign_key:doctor_id', CAST(count(*) AS BIGINT) FROM fact f WHERE f.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors x WHERE x.doctor_id = f.doctor_id)
UNION ALL SELECT 'fact_claims', 'foreign_key:procedure_id', CAST(count(*) AS BIGINT) FROM fact f WHERE f.procedure_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM procedures x WHERE x.procedure_id = f.procedure_id)
UNION ALL SELECT 'fact_claims', 'foreign_key:department_id', CAST(count(*) AS BIGINT) FROM fact f WHERE f.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments x WHERE x.department_id = f.department_id)
UNION ALL SELECT 'provider_service_lines', 'orphan:line', CAST((SELECT count(*) FROM provider_service_lines) - (SELECT count(*) FROM fact) AS BIGINT)
