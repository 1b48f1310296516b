-- Distinct NPIs and procedure codes, case ignored.
SELECT CAST(count(DISTINCT lower(npi)) AS BIGINT) AS unique_providers,
       CAST(count(DISTINCT lower(hcpcs_code)) AS BIGINT) AS unique_procedures
FROM provider_service_lines
