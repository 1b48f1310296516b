-- Original, kept, per-rule, removed and undecidable rows.
SELECT CAST(count(*) AS BIGINT) AS original,
       CAST(count_if(paid_amount <= billed_amount AND allowed_amount <= billed_amount) AS BIGINT) AS kept,
       CAST(count_if(paid_amount > billed_amount) AS BIGINT) AS paid_gt_billed,
       CAST(count_if(allowed_amount > billed_amount) AS BIGINT) AS allowed_gt_billed,
       CAST(count_if(paid_amount > billed_amount OR allowed_amount > billed_amount) AS BIGINT) AS removed,
       CAST(count_if((paid_amount > billed_amount OR allowed_amount > billed_amount) IS NOT TRUE
                     AND (paid_amount <= billed_amount AND allowed_amount <= billed_amount) IS NOT TRUE) AS BIGINT)
           AS undecidable
FROM fact
