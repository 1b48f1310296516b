-- Each distinct money text and its amount.
, texts AS (
    SELECT DISTINCT raw_text FROM (
        SELECT avg_submitted_charge AS raw_text FROM provider_service_lines
        UNION ALL SELECT avg_allowed_amount FROM provider_service_lines
        UNION ALL SELECT avg_payment_amount FROM provider_service_lines
        UNION ALL SELECT avg_standardized_amount FROM provider_service_lines
    ) WHERE raw_text IS NOT NULL
), trimmed AS (
    SELECT raw_text, trim(replace(replace(raw_text, '$', ''), ',', ''), ' ') AS t FROM texts
)
SELECT raw_text,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DECIMAL(12, 2)) END
           AS amount
FROM trimmed
