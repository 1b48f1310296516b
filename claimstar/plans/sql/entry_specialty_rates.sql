-- From raw service lines: the specialty collection-rate question.
, specialty AS (
    SELECT max(d.specialty) AS specialty, sum(pd.claims) AS total_claims,
           sum(pd.billed) AS billed, sum(pd.paid) AS paid
    FROM per_doctor pd JOIN doctors d USING (doctor_id)
    GROUP BY lower(d.specialty)
    HAVING sum(pd.claims) > 100
)
SELECT specialty,
       CAST(total_claims AS BIGINT) AS total_claims,
       '$' || format('{:,}', CAST(round(billed, 0) AS HUGEINT)) AS total_billed,
       '$' || format('{:,}', CAST(round(paid, 0) AS HUGEINT)) AS total_paid,
       printf('%.1f%%', round(CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) * 100, 1) + 0.0)
           AS collection_rate
FROM specialty
ORDER BY CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) ASC NULLS FIRST, specialty ASC NULLS FIRST
LIMIT 15
