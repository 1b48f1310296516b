-- Paid and weighted rate per city, no threshold.
SELECT max(d.city) AS city, CAST(sum(pd.paid) AS DECIMAL(38, 2)) AS total_paid,
       CAST(sum(pd.billed) AS DECIMAL(38, 2)) AS total_billed, CAST(sum(pd.claims) AS BIGINT) AS claims,
       CAST(sum(pd.paid) AS DOUBLE) / nullif(CAST(sum(pd.billed) AS DOUBLE), 0) AS collection_rate
FROM per_doctor pd JOIN doctors d USING (doctor_id)
GROUP BY lower(d.city)
