-- Fact rows breaking each per-service amount rule.
SELECT CAST(count_if(paid_amount > billed_amount) AS BIGINT) AS paid_gt_billed,
       CAST(count_if(allowed_amount > billed_amount) AS BIGINT) AS allowed_gt_billed,
       CAST(count_if(paid_amount > allowed_amount) AS BIGINT) AS paid_gt_allowed,
       CAST(count_if(billed_amount = 0) AS BIGINT) AS billed_zero
FROM fact
