-- Repeats of the declared unique keys.
SELECT 'fact_claims.claim_id' AS key_name, CAST(count(claim_id) - count(DISTINCT claim_id) AS BIGINT) AS duplicates FROM fact
UNION ALL SELECT 'dim_doctors.npi_number', CAST(count(npi_number) - count(DISTINCT npi_number) AS BIGINT) FROM doctors
UNION ALL SELECT 'dim_procedures.hcpcs_code', CAST(count(hcpcs_code) - count(DISTINCT lower(hcpcs_code)) AS BIGINT) FROM procedures
UNION ALL SELECT 'dim_diagnoses.icd10_code', CAST(count(icd10_code) - count(DISTINCT lower(icd10_code)) AS BIGINT) FROM diagnoses
