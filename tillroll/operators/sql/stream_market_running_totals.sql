-- Running feed lines and gross per market, per batch in which the market has rows.
WITH m AS (
    SELECT batch_no, country_clean, count(*) AS lines, sum(gross) AS g
    FROM combined WHERE feed_id IS NOT NULL GROUP BY batch_no, country_clean
)
SELECT batch_no, country_clean,
       CAST(sum(lines) OVER w AS BIGINT) AS cumulative_lines,
       CAST(round(sum(g) OVER w, 2) AS DECIMAL(38,2)) AS cumulative_gross
FROM m
WINDOW w AS (PARTITION BY country_clean ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
