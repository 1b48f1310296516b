-- Amounts of invalid claims over the medians of valid claims for the same service.
, peers AS (
    SELECT procedure_id, place_of_service, count(*) AS peers, median(CAST(billed_amount AS DOUBLE)) AS billed,
           median(CAST(allowed_amount AS DOUBLE)) AS allowed, median(CAST(paid_amount AS DOUBLE)) AS paid
    FROM clean GROUP BY ALL
)
SELECT d.npi_number, p.hcpcs_code, f.place_of_service, f.billed_amount, f.allowed_amount, f.paid_amount,
       coalesce(s.peers, 0) AS peers, CAST(f.billed_amount AS DOUBLE) / nullif(s.billed, 0) AS billed_ratio,
       CAST(f.allowed_amount AS DOUBLE) / nullif(s.allowed, 0) AS allowed_ratio,
       CAST(f.paid_amount AS DOUBLE) / nullif(s.paid, 0) AS paid_ratio
FROM fact f JOIN doctors d USING (doctor_id) JOIN procedures p USING (procedure_id)
LEFT JOIN peers s ON f.procedure_id = s.procedure_id AND f.place_of_service IS NOT DISTINCT FROM s.place_of_service
WHERE f.paid_amount > f.billed_amount OR f.allowed_amount > f.billed_amount
