-- Invoice basket values up to the 99th percentile in 50 equal bins.
WITH b AS (SELECT invoice_no, CAST(sum(gross) AS DOUBLE) AS value FROM ledger WHERE ready GROUP BY invoice_no),
p AS (SELECT quantile_cont(value, 0.99) AS p99, min(value) AS lo FROM b),
pw AS (SELECT p99, lo, (p99 - lo) / 50.0 AS w FROM p),
spine AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 50) t(i)),
c AS (
    SELECT CAST(CASE WHEN w > 0 THEN least(floor((value - lo) / w), 49) ELSE 0 END AS INTEGER) AS bin, count(*) AS n
    FROM b, pw WHERE value <= p99 GROUP BY 1
)
SELECT spine.bin, lo + spine.bin * w AS lower, lo + (spine.bin + 1) * w AS upper, CAST(coalesce(n, 0) AS BIGINT) AS baskets
FROM spine CROSS JOIN pw LEFT JOIN c ON c.bin = spine.bin
