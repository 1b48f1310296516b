-- Count, mean, sample deviation, min, interpolated quartiles and max of each measure.
, m AS (
    SELECT 'total_beneficiaries' AS column_name, 1 AS pos, CAST(total_beneficiaries AS DOUBLE) AS v FROM fact
    UNION ALL SELECT 'total_services', 2, CAST(total_services AS DOUBLE) FROM fact
    UNION ALL SELECT 'billed_amount', 3, CAST(billed_amount AS DOUBLE) FROM fact
    UNION ALL SELECT 'allowed_amount', 4, CAST(allowed_amount AS DOUBLE) FROM fact
    UNION ALL SELECT 'paid_amount', 5, CAST(paid_amount AS DOUBLE) FROM fact
    UNION ALL SELECT 'standardized_amount', 6, CAST(standardized_amount AS DOUBLE) FROM fact
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM m
GROUP BY column_name
