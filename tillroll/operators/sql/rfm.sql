-- Customer table over rfm-eligible ledger lines.
WITH e AS (SELECT * FROM ledger WHERE rfm_eligible),
snap AS (SELECT CAST(max(invoice_ts) AS DATE) + 1 AS d FROM e),
c AS (
    SELECT customer_key, max(invoice_ts) AS last_purchase, min(invoice_ts) AS first_purchase,
           count(DISTINCT invoice_no) AS frequency_orders, CAST(sum(gross) AS DECIMAL(38,4)) AS monetary_value,
           CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT year_month) AS active_months
    FROM e GROUP BY customer_key
),
m AS (
    SELECT customer_key, country_clean,
           row_number() OVER (PARTITION BY customer_key ORDER BY count(*) DESC, country_clean) AS r
    FROM e GROUP BY customer_key, country_clean
)
SELECT c.customer_key, last_purchase, first_purchase, CAST(frequency_orders AS BIGINT) AS frequency_orders,
       monetary_value, units, CAST(active_months AS BIGINT) AS active_months, m.country_clean AS country,
       CAST(snap.d - CAST(last_purchase AS DATE) AS BIGINT) AS recency_days,
       -- exact half-away rounding of value / orders to 4 decimals (both non-negative)
       CAST(((CAST(monetary_value * 10000 AS HUGEINT) * 2 + frequency_orders) // (2 * frequency_orders)) * 0.0001
            AS DECIMAL(38,4)) AS average_order_value,
       CAST(floor((epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000) AS BIGINT) AS tenure_days,
       CASE WHEN frequency_orders > 1
            THEN floor((epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000) / (frequency_orders - 1)
       END AS cadence_days
FROM c JOIN m ON c.customer_key = m.customer_key AND m.r = 1, snap
