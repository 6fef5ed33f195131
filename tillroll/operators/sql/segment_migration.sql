-- Customers whose frozen-model segment differs between the ledger-only and the combined customer table.
WITH both_tables AS (
    SELECT 'old' AS side, customer_key, recency_days, frequency_orders, monetary_value FROM rfm
    UNION ALL
    SELECT 'new', customer_key, recency_days, frequency_orders, monetary_value FROM combined_rfm
), z AS (
    SELECT b.side, b.customer_key,
           (ln(1 + greatest(b.recency_days, 0)) - fr.mean) / fr.scale AS z0,
           (ln(1 + greatest(b.frequency_orders, 0)) - ff.mean) / ff.scale AS z1,
           (ln(1 + greatest(CAST(b.monetary_value AS DOUBLE), 0)) - fm.mean) / fm.scale AS z2
    FROM both_tables b,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'recency_days') fr,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'frequency_orders') ff,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'monetary_value') fm
), d AS (
    SELECT z.side, z.customer_key, c.cluster, c.segment,
           (z0 - c.recency_z) * (z0 - c.recency_z) + (z1 - c.frequency_z) * (z1 - c.frequency_z)
           + (z2 - c.monetary_z) * (z2 - c.monetary_z) AS dist
    FROM z, segment_centroids c
), dm AS (
    SELECT *, min(dist) OVER (PARTITION BY side, customer_key) AS mind FROM d
), best AS (
    SELECT side, customer_key, segment,
           row_number() OVER (PARTITION BY side, customer_key
                              ORDER BY CASE WHEN dist <= mind + 1e-12 THEN 0 ELSE 1 END, cluster) AS r
    FROM dm
), o AS (SELECT customer_key, segment FROM best WHERE r = 1 AND side = 'old'),
n AS (SELECT customer_key, segment FROM best WHERE r = 1 AND side = 'new')
SELECT coalesce(o.customer_key, n.customer_key) AS customer_key, o.segment AS old_segment, n.segment AS new_segment
FROM o FULL OUTER JOIN n ON o.customer_key = n.customer_key
WHERE o.segment IS DISTINCT FROM n.segment
