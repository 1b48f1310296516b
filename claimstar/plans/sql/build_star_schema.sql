-- Rows of the six tables written by the star-schema build.
SELECT 'dim_doctors' AS tbl, CAST(count(*) AS BIGINT) AS rows_loaded FROM doctors
UNION ALL SELECT 'dim_procedures', CAST(count(*) AS BIGINT) FROM procedures
UNION ALL SELECT 'dim_departments', CAST(count(*) AS BIGINT) FROM departments
UNION ALL SELECT 'dim_hospitals', CAST(count(*) AS BIGINT) FROM hospitals
UNION ALL SELECT 'dim_diagnoses', CAST(count(*) AS BIGINT) FROM diagnoses
UNION ALL SELECT 'fact_claims', CAST(count(*) AS BIGINT) FROM fact
