-- Each distinct count text and its whole count.
, texts AS (
    SELECT DISTINCT raw_text FROM (
        SELECT total_beneficiaries AS raw_text FROM provider_service_lines
        UNION ALL SELECT total_services FROM provider_service_lines
    ) WHERE raw_text IS NOT NULL
), trimmed AS (
    SELECT raw_text, trim(replace(raw_text, ',', ''), ' ') AS t FROM texts
)
SELECT raw_text,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(TRY_CAST(t AS DECIMAL(38, 2)), 0) AS INTEGER) END AS count
FROM trimmed
