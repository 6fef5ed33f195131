-- Hourly windows of feed rows not behind the watermark of their batch (latest earlier invoice time - 2 h).
WITH f AS (SELECT * FROM combined WHERE feed_id IS NOT NULL),
bm AS (SELECT batch_no, max(invoice_ts) AS mx FROM f GROUP BY batch_no),
wm AS (
    SELECT batch_no,
           max(mx) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark
    FROM bm
),
c AS (
    SELECT f.* FROM f JOIN wm ON f.batch_no = wm.batch_no
    WHERE f.invoice_ts IS NOT NULL AND (wm.watermark IS NULL OR f.invoice_ts >= wm.watermark)
)
SELECT CAST(date_trunc('hour', invoice_ts) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', invoice_ts) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed_lines,
       CAST(coalesce(sum(observed_value) FILTER (WHERE completed), 0) AS DECIMAL(38,4)) AS sales_value
FROM c GROUP BY 1, 2
