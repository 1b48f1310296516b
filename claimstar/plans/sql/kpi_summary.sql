-- Headline measures as numbers.
, t AS (
    SELECT sum(paid_amount * total_services) AS paid, sum(billed_amount * total_services) AS billed, count(*) AS n
    FROM fact
)
SELECT CAST(paid AS DECIMAL(38, 2)) AS total_paid, CAST(billed AS DECIMAL(38, 2)) AS total_billed,
       CAST(n AS BIGINT) AS claim_count, CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) AS collection_rate
FROM t
