-- Per ledger line: missing_customer, missing_description, missing_date, cancelled, is_return, zero_quantity, negative_price, zero_price, completed, ready, rfm_eligible, rec_eligible, issue_count, status.
SELECT line_no, missing_customer, missing_description, missing_date, cancelled, is_return, zero_quantity, negative_price, zero_price, completed, ready, rfm_eligible, rec_eligible, issue_count, status
FROM ledger
