-- the latest sale of the same product to the same customer that is not later than the return
WITH returned AS (
    SELECT line_no, customer_key, description_clean, return_value, customer_id, invoice_ts, purchase_date
    FROM ledger WHERE is_merchandise AND return_value > 0
), sale AS (
    SELECT customer_id, description_clean, invoice_ts, max(line_no) AS sale_line_no
    FROM ledger WHERE rfm_eligible GROUP BY ALL
)
SELECT r.line_no, r.customer_key, r.description_clean, r.return_value, s.sale_line_no,
       date_diff('day', CAST(s.invoice_ts AS DATE), r.purchase_date) AS days_to_return
FROM returned r ASOF LEFT JOIN sale s
ON r.customer_id = s.customer_id AND r.description_clean = s.description_clean AND r.invoice_ts >= s.invoice_ts
