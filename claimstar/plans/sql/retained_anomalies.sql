-- What cleaning keeps on purpose.
SELECT CAST(count_if(paid_amount = 0) AS BIGINT) AS zero_paid, CAST(max(total_services) AS INTEGER) AS max_total_services,
       CAST(count_if(billed_amount = CAST('99999.99' AS DECIMAL(12, 2))) AS BIGINT) AS sentinel_billed
FROM clean
