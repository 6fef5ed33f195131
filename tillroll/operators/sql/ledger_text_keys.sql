-- Per ledger line: description_clean, country_clean, customer_key, is_merchandise.
SELECT line_no, description_clean, country_clean, customer_key, is_merchandise
FROM ledger
