-- Neighbours of the best-selling product that has recommendations.
WITH prods AS (SELECT DISTINCT product FROM neighbors),
sales AS (SELECT description_clean AS product, sum(gross) AS g FROM ledger WHERE ready AND is_merchandise GROUP BY 1),
a AS (
    SELECT prods.product FROM prods LEFT JOIN sales ON sales.product = prods.product
    ORDER BY sales.g DESC NULLS LAST, prods.product LIMIT 1
)
SELECT n.product, n.rank, n.recommended_product, n.similarity, n.shared_customers
FROM neighbors n JOIN a ON n.product = a.product
