-- The ten providers with the largest amount paid, ties at the tenth place kept.
, ranked AS (
    SELECT d.npi_number, d.first_name || ' ' || d.last_name AS provider_name, d.specialty, d.city, pd.paid,
           rank() OVER (ORDER BY pd.paid DESC NULLS LAST) AS rnk
    FROM per_doctor pd JOIN doctors d USING (doctor_id)
)
SELECT npi_number, provider_name, specialty, city, CAST(paid AS DECIMAL(38, 2)) AS total_paid,
       CAST(rnk AS INTEGER) AS rank
FROM ranked
WHERE rnk <= 10
ORDER BY rank, npi_number NULLS FIRST
