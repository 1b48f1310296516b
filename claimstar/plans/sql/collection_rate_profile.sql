-- Profile of cleaned rows' paid / billed.
, r AS (SELECT CAST(paid_amount AS DOUBLE) / nullif(CAST(billed_amount AS DOUBLE), 0) AS rate FROM clean)
SELECT CAST(count(rate) AS BIGINT) AS count, avg(rate) AS mean, stddev_samp(rate) AS std, min(rate) AS min,
       quantile_cont(rate, 0.25) AS p25, quantile_cont(rate, 0.5) AS p50, quantile_cont(rate, 0.75) AS p75,
       max(rate) AS max, CAST(count_if(rate > 1) AS BIGINT) AS above_one
FROM r
