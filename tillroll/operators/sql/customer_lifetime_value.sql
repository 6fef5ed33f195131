-- value of the next 365 days if orders keep coming at each customer's interval
WITH usual AS (SELECT median(cadence_days) AS days FROM rfm WHERE cadence_days > 0
), expected AS (
    SELECT customer_key, frequency_orders, CAST(average_order_value AS DOUBLE) AS order_value,
           greatest(CAST(recency_days AS DOUBLE), CASE WHEN cadence_days > 0 THEN cadence_days ELSE days END) AS interval_days
    FROM rfm, usual
), projected AS (
    SELECT customer_key, interval_days,
           CASE WHEN frequency_orders > 0 THEN order_value * 365 / interval_days ELSE 0 END AS projected_value
    FROM expected
)
SELECT customer_key, interval_days, projected_value,
       row_number() OVER (ORDER BY CAST(projected_value AS DECIMAL(38, 7)) DESC, customer_key) AS value_rank
FROM projected
