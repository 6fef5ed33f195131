-- The 30 highest-value At Risk customers.
SELECT customer_key, country, recency_days, frequency_orders, monetary_value, average_order_value
FROM scored WHERE segment = 'At Risk' ORDER BY monetary_value DESC, customer_key LIMIT 30
