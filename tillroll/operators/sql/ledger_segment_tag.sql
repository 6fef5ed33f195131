-- Per ledger line: customer key and its frozen-model segment.
SELECT line_no, customer_key, customer_segment FROM tagged
