-- The fifteen specialties with the lowest weighted rate among those with more than 100 claims.
, specialty AS (
    SELECT max(d.specialty) AS specialty, sum(pd.claims) AS total_claims, sum(pd.billed) AS billed, sum(pd.paid) AS paid
    FROM per_doctor pd JOIN doctors d USING (doctor_id)
    GROUP BY lower(d.specialty)
    HAVING sum(pd.claims) > 100
)
SELECT specialty, CAST(total_claims AS BIGINT) AS total_claims, CAST(billed AS DECIMAL(38, 2)) AS total_billed,
       CAST(paid AS DECIMAL(38, 2)) AS total_paid,
       CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) AS collection_rate
FROM specialty
ORDER BY collection_rate ASC NULLS FIRST, specialty ASC NULLS FIRST
LIMIT 15
