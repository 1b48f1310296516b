-- Provider numbers whose lines disagree on their attributes, case and padding ignored.
, variants AS (
    SELECT npi_number, count(*) AS n
    FROM lines
    WHERE npi_number IS NOT NULL
    GROUP BY npi_number, lower(trim(first_name, ' ')), lower(trim(last_name, ' ')),
             lower(trim(provider_type, ' ')), lower(trim(credentials, ' ')), lower(trim(city, ' ')),
             lower(state), lower(entity_code)
)
SELECT npi_number, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS service_lines
FROM variants
GROUP BY npi_number
HAVING count(*) > 1
