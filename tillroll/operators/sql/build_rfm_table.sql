-- The customer table.
SELECT * FROM rfm
