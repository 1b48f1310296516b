-- Service lines whose NPI is NULL or empty.
SELECT CAST(count_if(npi IS NULL OR npi = '') AS BIGINT) AS missing_npi FROM provider_service_lines
