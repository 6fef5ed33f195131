-- Per ledger line: observed_value, gross, return_value, net.
SELECT line_no, observed_value, gross, return_value, net
FROM ledger
