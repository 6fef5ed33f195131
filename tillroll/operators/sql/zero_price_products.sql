-- The 25 products with the most zero-price lines.
SELECT description_clean, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM ledger WHERE unit_price = 0 GROUP BY description_clean
ORDER BY lines DESC, description_clean LIMIT 25
