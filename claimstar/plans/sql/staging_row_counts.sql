-- Rows of the three staging tables.
SELECT 'medicare' AS source, CAST(count(*) AS BIGINT) AS total_rows FROM provider_service_lines
UNION ALL SELECT 'hospitals', CAST(count(*) AS BIGINT) FROM enforcement_actions
UNION ALL SELECT 'icd10', CAST(count(*) AS BIGINT) FROM diagnosis_code_lines
