-- Segment means and their min-max normalised values (recency inverted).
WITH m AS (
    SELECT segment, round(avg(recency_days), 2) AS recency, round(avg(frequency_orders), 2) AS frequency,
           round(avg(CAST(monetary_value AS DOUBLE)), 2) AS monetary,
           round(avg(CAST(average_order_value AS DOUBLE)), 2) AS order_value, round(avg(cadence_days), 2) AS cadence
    FROM scored GROUP BY segment
), f AS (
    SELECT *, coalesce(recency, median(recency) OVER ()) AS fr, coalesce(frequency, median(frequency) OVER ()) AS ff,
           coalesce(monetary, median(monetary) OVER ()) AS fm, coalesce(order_value, median(order_value) OVER ()) AS fo,
           coalesce(cadence, median(cadence) OVER ()) AS fc
    FROM m
), r AS (
    SELECT *, min(fr) OVER () AS lr, max(fr) OVER () - min(fr) OVER () AS dr,
           min(ff) OVER () AS lf, max(ff) OVER () - min(ff) OVER () AS df,
           min(fm) OVER () AS lm, max(fm) OVER () - min(fm) OVER () AS dm,
           min(fo) OVER () AS lo, max(fo) OVER () - min(fo) OVER () AS do_,
           min(fc) OVER () AS lc, max(fc) OVER () - min(fc) OVER () AS dc
    FROM f
)
SELECT segment, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
       CAST(monetary AS DOUBLE) AS monetary, CAST(order_value AS DOUBLE) AS order_value, CAST(cadence AS DOUBLE) AS cadence,
       1 - (fr - lr) / CASE WHEN dr = 0 THEN 1 ELSE dr END AS n_recency,
       (ff - lf) / CASE WHEN df = 0 THEN 1 ELSE df END AS n_frequency,
       (fm - lm) / CASE WHEN dm = 0 THEN 1 ELSE dm END AS n_monetary,
       (fo - lo) / CASE WHEN do_ = 0 THEN 1 ELSE do_ END AS n_order_value,
       (fc - lc) / CASE WHEN dc = 0 THEN 1 ELSE dc END AS n_cadence
FROM r
