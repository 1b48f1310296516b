-- Providers per entity type.
SELECT entity_type, CAST(count(*) AS BIGINT) AS providers FROM doctors GROUP BY entity_type
