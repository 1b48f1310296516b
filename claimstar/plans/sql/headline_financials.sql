-- Headline totals of the whole fact, as display text.
, t AS (
    SELECT count(*) AS n, sum(total_services) AS services,
           sum(billed_amount * total_services) AS billed, sum(paid_amount * total_services) AS paid
    FROM fact
)
SELECT CAST(n AS BIGINT) AS total_claims, CAST(services AS BIGINT) AS total_services_performed,
       '$' || format('{:,}', CAST(round(billed, 0) AS HUGEINT)) AS total_billed,
       '$' || format('{:,}', CAST(round(paid, 0) AS HUGEINT)) AS total_paid,
       printf('%.1f%%', round(CAST(paid AS DOUBLE) / nullif(CAST(billed AS DOUBLE), 0) * 100, 1) + 0.0)
           AS payment_to_charge_rate
FROM t
