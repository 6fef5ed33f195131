-- customers as they stood at each month's end, from all their lines before it
WITH e AS (SELECT * FROM ledger WHERE rfm_eligible), months AS (
    SELECT DISTINCT year_month AS ym, CAST(CAST(year_month || '-01' AS DATE) + INTERVAL 1 MONTH AS DATE) AS snap FROM e
), h AS (
    SELECT ym, customer_key, CAST(min(snap) - CAST(max(invoice_ts) AS DATE) AS BIGINT) AS recency_days,
           count(DISTINCT invoice_no) AS frequency_orders, CAST(sum(gross) AS DECIMAL(38,4)) AS monetary_value
    FROM months JOIN e ON e.invoice_ts < snap GROUP BY ym, customer_key
), f AS (
    SELECT max(mean) FILTER (feature = 'recency_days') AS m0, max(scale) FILTER (feature = 'recency_days') AS s0,
           max(mean) FILTER (feature = 'frequency_orders') AS m1, max(scale) FILTER (feature = 'frequency_orders') AS s1,
           max(mean) FILTER (feature = 'monetary_value') AS m2, max(scale) FILTER (feature = 'monetary_value') AS s2
    FROM feature_scaling
), d AS (
    SELECT h.*, c.cluster, c.segment, ((ln(1 + greatest(recency_days, 0)) - m0) / s0 - recency_z) ^ 2
           + ((ln(1 + greatest(frequency_orders, 0)) - m1) / s1 - frequency_z) ^ 2
           + ((ln(1 + greatest(CAST(monetary_value AS DOUBLE), 0)) - m2) / s2 - monetary_z) ^ 2 AS dist
    FROM h, f, segment_centroids c
), near AS (
    SELECT * FROM (SELECT *, min(dist) OVER (PARTITION BY ym, customer_key) AS least FROM d) WHERE dist <= least + 1e-12
    QUALIFY row_number() OVER (PARTITION BY ym, customer_key ORDER BY cluster) = 1
)
SELECT ym AS year_month, customer_key, recency_days, frequency_orders, monetary_value, segment,
       lag(segment) OVER (PARTITION BY customer_key ORDER BY ym) AS previous_segment
FROM near
