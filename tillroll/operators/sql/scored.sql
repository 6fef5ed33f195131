-- Customer table with the segment of the nearest frozen-model centroid.
WITH z AS (
    SELECT r.customer_key,
           (ln(1 + greatest(r.recency_days, 0)) - fr.mean) / fr.scale AS z0,
           (ln(1 + greatest(r.frequency_orders, 0)) - ff.mean) / ff.scale AS z1,
           (ln(1 + greatest(CAST(r.monetary_value AS DOUBLE), 0)) - fm.mean) / fm.scale AS z2
    FROM rfm r,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'recency_days') fr,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'frequency_orders') ff,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'monetary_value') fm
), d AS (
    SELECT z.customer_key, c.cluster, c.segment,
           (z0 - c.recency_z) * (z0 - c.recency_z) + (z1 - c.frequency_z) * (z1 - c.frequency_z)
           + (z2 - c.monetary_z) * (z2 - c.monetary_z) AS dist
    FROM z, segment_centroids c
), dm AS (
    SELECT *, min(dist) OVER (PARTITION BY customer_key) AS mind FROM d
), best AS (
    SELECT customer_key, cluster, segment,
           row_number() OVER (PARTITION BY customer_key
                              ORDER BY CASE WHEN dist <= mind + 1e-12
                                            THEN 0 ELSE 1 END, cluster) AS r
    FROM dm
)
SELECT rfm.*, CAST(best.cluster AS TINYINT) AS cluster, best.segment
FROM rfm JOIN best ON rfm.customer_key = best.customer_key AND best.r = 1
