-- The first 1,000 ledger rows in export order.
SELECT line_no, invoice_no, description_clean, quantity, unit_price, invoice_ts, customer_key, country_clean, status,
       gross, return_value, net, price_band, year_month, is_canonical, is_merchandise, ready, rfm_eligible,
       issue_count, customer_segment
FROM tagged ORDER BY line_no LIMIT 1000
