-- Service lines with each provider's and each procedure code's most frequent values.
, stacked AS (
    UNPIVOT (SELECT 'npi' AS kind, CAST(npi_number AS VARCHAR) AS key, last_name, first_name, credentials, entity_code, city,
                    state, provider_type
             FROM lines WHERE npi_number IS NOT NULL)
    ON last_name, first_name, credentials, entity_code, city, state, provider_type INTO NAME name VALUE value
    UNION ALL
    UNPIVOT (SELECT 'code' AS kind, lower(hcpcs_code) AS key, hcpcs_desc, hcpcs_drug_ind
             FROM lines WHERE hcpcs_code IS NOT NULL)
    ON hcpcs_desc, hcpcs_drug_ind INTO NAME name VALUE value
),
chosen AS (
    SELECT kind, key, name, value FROM stacked GROUP BY kind, key, name, value
    QUALIFY row_number() OVER (PARTITION BY kind, key, name ORDER BY count(*) DESC, value DESC) = 1
),
by_key AS (
    SELECT kind, key, map(list(name), list(value)) AS shown FROM chosen GROUP BY kind, key
)
SELECT l.npi,
       CASE WHEN l.npi_number IS NULL THEN l.last_name ELSE p.shown['last_name'] END AS last_name,
       CASE WHEN l.npi_number IS NULL THEN l.first_name ELSE p.shown['first_name'] END AS first_name,
       l.middle_initial,
       CASE WHEN l.npi_number IS NULL THEN l.credentials ELSE p.shown['credentials'] END AS credentials,
       CASE WHEN l.npi_number IS NULL THEN l.entity_code ELSE p.shown['entity_code'] END AS entity_code,
       l.street1, l.street2,
       CASE WHEN l.npi_number IS NULL THEN l.city ELSE p.shown['city'] END AS city,
       CASE WHEN l.npi_number IS NULL THEN l.state ELSE p.shown['state'] END AS state,
       l.state_fips, l.zip, l.ruca, l.ruca_desc, l.country,
       CASE WHEN l.npi_number IS NULL THEN l.provider_type ELSE p.shown['provider_type'] END AS provider_type,
       l.medicare_participating, l.hcpcs_code,
       CASE WHEN l.hcpcs_code IS NULL THEN l.hcpcs_desc ELSE c.shown['hcpcs_desc'] END AS hcpcs_desc,
       CASE WHEN l.hcpcs_code IS NULL THEN l.hcpcs_drug_ind ELSE c.shown['hcpcs_drug_ind'] END AS hcpcs_drug_ind,
       l.place_of_service, l.total_beneficiaries, l.total_services, l.total_bene_day_services, l.avg_submitted_charge,
       l.avg_allowed_amount, l.avg_payment_amount, l.avg_standardized_amount
FROM lines l
LEFT JOIN by_key p ON p.kind = 'npi' AND p.key = CAST(l.npi_number AS VARCHAR)
LEFT JOIN by_key c ON c.kind = 'code' AND c.key = lower(l.hcpcs_code)
