-- Nearest frozen-model centroid for each probe; null inputs give null answers.
WITH z AS (
    SELECT q.request_id,
           q.recency_days IS NULL OR q.frequency_orders IS NULL OR q.monetary_value IS NULL AS has_null,
           (ln(1 + greatest(q.recency_days, 0)) - fr.mean) / fr.scale AS z0,
           (ln(1 + greatest(q.frequency_orders, 0)) - ff.mean) / ff.scale AS z1,
           (ln(1 + greatest(q.monetary_value, 0)) - fm.mean) / fm.scale AS z2
    FROM score_requests q,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'recency_days') fr,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'frequency_orders') ff,
         (SELECT mean, scale FROM feature_scaling WHERE feature = 'monetary_value') fm
), d AS (
    SELECT z.request_id, z.has_null, c.cluster, c.segment,
           (z0 - c.recency_z) * (z0 - c.recency_z) + (z1 - c.frequency_z) * (z1 - c.frequency_z)
           + (z2 - c.monetary_z) * (z2 - c.monetary_z) AS dist
    FROM z, segment_centroids c
), dm AS (
    SELECT *, min(dist) OVER (PARTITION BY request_id) AS mind FROM d
), best AS (
    SELECT *,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY CASE WHEN dist <= mind + 1e-12
                                            THEN 0 ELSE 1 END, cluster) AS r
    FROM dm
)
SELECT request_id,
       CAST(CASE WHEN has_null THEN NULL ELSE cluster END AS TINYINT) AS cluster,
       CASE WHEN has_null THEN NULL ELSE segment END AS segment,
       CASE WHEN has_null THEN NULL ELSE mind END AS distance
FROM best WHERE r = 1
