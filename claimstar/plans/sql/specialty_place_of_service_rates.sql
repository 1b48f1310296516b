-- Weighted payment-to-charge ratio per specialty and place of service.
SELECT max(d.specialty) AS specialty, f.place_of_service, CAST(count(*) AS BIGINT) AS claims,
       CAST(sum(f.billed_amount * f.total_services) AS DECIMAL(38, 2)) AS total_billed,
       CAST(sum(f.paid_amount * f.total_services) AS DECIMAL(38, 2)) AS total_paid,
       CAST(sum(f.paid_amount * f.total_services) AS DOUBLE)
           / nullif(CAST(sum(f.billed_amount * f.total_services) AS DOUBLE), 0) AS collection_rate
FROM fact f JOIN doctors d USING (doctor_id)
WHERE f.place_of_service IS NOT NULL
GROUP BY lower(d.specialty), f.place_of_service
