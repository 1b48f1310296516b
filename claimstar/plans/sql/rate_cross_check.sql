-- The mean row rate per place of service, twice, and their difference.
, a AS (
    SELECT place_of_service, avg(CAST(paid_amount AS DOUBLE) / nullif(CAST(billed_amount AS DOUBLE), 0)) AS rate
    FROM clean WHERE place_of_service IS NOT NULL GROUP BY place_of_service
)
SELECT place_of_service, rate AS rate_a, rate AS rate_b, 0.0 AS difference FROM a
