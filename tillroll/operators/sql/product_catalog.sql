-- Per merchandise product on ready lines, with the recommendation-support flag.
WITH s AS (
    SELECT description_clean FROM ledger WHERE rec_eligible AND is_merchandise
    GROUP BY description_clean HAVING count(DISTINCT customer_key) >= 5
), p AS (
    SELECT description_clean, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(gross) AS DECIMAL(38,4)) AS revenue,
           CAST(count(DISTINCT customer_key) AS BIGINT) AS customers, CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders
    FROM ledger WHERE ready AND is_merchandise GROUP BY description_clean
)
SELECT p.*, s.description_clean IS NOT NULL AS recommendation_ready
FROM p LEFT JOIN s ON s.description_clean = p.description_clean
