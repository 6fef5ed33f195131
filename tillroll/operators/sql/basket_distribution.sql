-- Summary statistics of invoice baskets (ready lines per invoice).
WITH b AS (
    SELECT invoice_no, CAST(sum(gross) AS DOUBLE) AS value, CAST(sum(quantity) AS DOUBLE) AS units,
           CAST(count(DISTINCT description_clean) AS DOUBLE) AS products
    FROM ledger WHERE ready GROUP BY invoice_no
), s AS (
    SELECT 'value' AS measure, value AS v FROM b
    UNION ALL SELECT 'units', units FROM b
    UNION ALL SELECT 'products', products FROM b
)
SELECT measure, CAST(count(*) AS BIGINT) AS count, round(avg(v), 2) AS mean, round(stddev_samp(v), 2) AS std,
       round(min(v), 2) AS min, round(quantile_cont(v, 0.25), 2) AS p25, round(quantile_cont(v, 0.5), 2) AS p50,
       round(quantile_cont(v, 0.75), 2) AS p75, round(quantile_cont(v, 0.9), 2) AS p90,
       round(quantile_cont(v, 0.95), 2) AS p95, round(quantile_cont(v, 0.99), 2) AS p99, round(max(v), 2) AS max
FROM s GROUP BY measure
