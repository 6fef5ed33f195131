-- months with a later one already known that a delivery changes, before and after it
WITH l AS (
    SELECT coalesce(batch_no, -1000000) AS batch, year_month AS ym, gross AS g, return_value AS r FROM combined WHERE year_month IS NOT NULL
), late AS (
    SELECT batch, ym, count(*) AS late_lines FROM l WHERE batch > -1000000 AND (g > 0 OR r > 0) GROUP BY ALL
), reached AS (
    SELECT t.batch, max(l.ym) AS latest FROM (SELECT DISTINCT batch FROM late) t JOIN l ON l.batch < t.batch GROUP BY ALL
)
SELECT CAST(t.batch AS INTEGER) AS batch_no, t.ym AS year_month, t.late_lines,
       CAST(coalesce(sum(g) FILTER (l.batch < t.batch), 0) AS DECIMAL(38,4)) AS gross_before, CAST(sum(g) AS DECIMAL(38,4)) AS gross_after,
       CAST(coalesce(sum(r) FILTER (l.batch < t.batch), 0) AS DECIMAL(38,4)) AS return_before, CAST(sum(r) AS DECIMAL(38,4)) AS return_after
FROM late t JOIN reached USING (batch) JOIN l ON l.ym = t.ym AND l.batch <= t.batch
WHERE t.ym < latest GROUP BY t.batch, t.ym, t.late_lines
