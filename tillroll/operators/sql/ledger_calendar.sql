-- Per ledger line: invoice_ts, year_month, weekday, hour, purchase_date, price_band.
SELECT line_no, invoice_ts, year_month, weekday, hour, purchase_date, price_band
FROM ledger
