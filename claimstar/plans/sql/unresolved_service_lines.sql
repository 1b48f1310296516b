-- Lines the fact build drops, per reason.
, flagged AS (
    SELECT
        l.npi_number IS NULL AS bad_npi,
        NOT EXISTS (SELECT 1 FROM procedures p WHERE lower(p.hcpcs_code) = lower(l.hcpcs_code)) AS bad_proc,
        NOT EXISTS (SELECT 1 FROM departments dp WHERE lower(dp.department_name) = lower(trim(l.provider_type, ' ')))
            AS bad_spec,
        l.npi, l.hcpcs_code, l.provider_type
    FROM lines l
), reasons AS (
    SELECT 'npi' AS reason, npi AS value FROM flagged WHERE bad_npi
    UNION ALL SELECT 'procedure', hcpcs_code FROM flagged WHERE bad_proc
    UNION ALL SELECT 'specialty', provider_type FROM flagged WHERE bad_spec
)
SELECT reason, CAST(count(*) AS BIGINT) AS service_lines,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
FROM reasons
GROUP BY reason
