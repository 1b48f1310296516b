-- Amount paid per provider city, case ignored.
SELECT max(d.city) AS city, CAST(sum(pd.paid) AS DECIMAL(38, 2)) AS total_paid
FROM per_doctor pd JOIN doctors d USING (doctor_id)
GROUP BY lower(d.city)
