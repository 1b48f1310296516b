-- City payment ratios beside those expected from each city's specialties.
, mix AS (
    SELECT lower(d.city) AS k_city, lower(d.specialty) AS k_spec, max(d.city) AS city,
           sum(pd.billed) AS billed, sum(pd.paid) AS paid
    FROM per_doctor pd JOIN doctors d USING (doctor_id)
    GROUP BY lower(d.city), lower(d.specialty)
),
overall AS (
    SELECT k_spec, CAST(sum(paid) AS DOUBLE) / nullif(CAST(sum(billed) AS DOUBLE), 0) AS rate FROM mix GROUP BY k_spec
)
SELECT max(m.city) AS city, CAST(sum(m.billed) AS DECIMAL(38, 2)) AS total_billed, CAST(sum(m.paid) AS DECIMAL(38, 2)) AS total_paid,
       sum(CAST(m.billed AS DOUBLE) * o.rate) AS expected_paid,
       CAST(sum(m.paid) AS DOUBLE) / nullif(CAST(sum(m.billed) AS DOUBLE), 0) AS collection_rate,
       sum(CAST(m.billed AS DOUBLE) * o.rate) / nullif(CAST(sum(m.billed) AS DOUBLE), 0) AS expected_rate
FROM mix m JOIN overall o ON m.k_spec IS NOT DISTINCT FROM o.k_spec
GROUP BY m.k_city
