-- The notebook returns the place-of-service summary of the written, cleaned fact.
SELECT place_of_service, CAST(count(*) AS BIGINT) AS claims,
       avg(CAST(billed_amount AS DOUBLE)) AS avg_billed, avg(CAST(allowed_amount AS DOUBLE)) AS avg_allowed,
       avg(CAST(paid_amount AS DOUBLE)) AS avg_paid,
       avg(CAST(paid_amount AS DOUBLE) / nullif(CAST(billed_amount AS DOUBLE), 0)) AS avg_collection_rate
FROM clean
WHERE place_of_service IS NOT NULL
GROUP BY place_of_service
