-- Cities with the most paid among those with more than 500 claims.
SELECT max(d.city) AS city, CAST(count(DISTINCT pd.doctor_id) AS BIGINT) AS providers,
       CAST(sum(pd.claims) AS BIGINT) AS claims, CAST(sum(pd.paid) AS DECIMAL(38, 2)) AS total_paid,
       round(CAST(sum(pd.paid) AS DOUBLE) / nullif(CAST(sum(pd.billed) AS DOUBLE), 0) * 100, 1) + 0.0 AS collection_pct
FROM per_doctor pd JOIN doctors d USING (doctor_id)
GROUP BY lower(d.city)
HAVING sum(pd.claims) > 500
ORDER BY total_paid DESC NULLS LAST, city NULLS FIRST
LIMIT 20
