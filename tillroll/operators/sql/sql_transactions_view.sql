-- Narrow ledger projection with 0/1 flags and timestamp text.
SELECT line_no, invoice_no, stock_code, description_clean, quantity, unit_price, customer_id, customer_key,
       country_clean, strftime(invoice_ts, '%Y-%m-%d %H:%M:%S') AS invoice_ts_text, year_month, weekday, hour,
       price_band, status, CAST(is_merchandise AS INTEGER) AS is_merchandise,
       CAST(is_duplicate AS INTEGER) AS is_duplicate, CAST(is_canonical AS INTEGER) AS is_canonical,
       CAST(missing_customer AS INTEGER) AS missing_customer, CAST(missing_description AS INTEGER) AS missing_description,
       CAST(ready AS INTEGER) AS ready, gross, return_value, net, customer_segment
FROM tagged
