-- Material procedures (billed above 1,000,000) leaving the most unpaid.
, per_code AS (
    SELECT p.hcpcs_code, p.description, sum(f.total_services) AS times_performed,
           sum(f.billed_amount * f.total_services) AS billed, sum(f.paid_amount * f.total_services) AS paid
    FROM fact f JOIN procedures p USING (procedure_id)
    GROUP BY p.hcpcs_code, p.description
)
SELECT description, CAST(times_performed AS BIGINT) AS times_performed,
       CAST(billed AS DECIMAL(38, 2)) AS total_billed, CAST(paid AS DECIMAL(38, 2)) AS total_paid,
       CAST(billed - paid AS DECIMAL(38, 2)) AS amount_written_off,
       round(CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) * 100, 1) + 0.0 AS collection_pct
FROM per_code
WHERE billed > 1000000
ORDER BY billed - paid DESC NULLS LAST, hcpcs_code NULLS FIRST
LIMIT 15
