-- Eleven quality checks with row counts and share of all rows.
WITH c AS (
    SELECT 'Rows preserved' AS "check", count(*) AS rows FROM ledger
    UNION ALL SELECT 'Missing CustomerID', count(*) FILTER (WHERE missing_customer) FROM ledger
    UNION ALL SELECT 'Missing Description', count(*) FILTER (WHERE missing_description) FROM ledger
    UNION ALL SELECT 'Missing / invalid date', count(*) FILTER (WHERE missing_date) FROM ledger
    UNION ALL SELECT 'Exact duplicate rows', count(*) FILTER (WHERE is_duplicate) FROM ledger
    UNION ALL SELECT 'Cancelled invoices', count(*) FILTER (WHERE cancelled) FROM ledger
    UNION ALL SELECT 'Negative quantity', count(*) FILTER (WHERE is_return) FROM ledger
    UNION ALL SELECT 'Zero quantity', count(*) FILTER (WHERE zero_quantity) FROM ledger
    UNION ALL SELECT 'Negative price', count(*) FILTER (WHERE negative_price) FROM ledger
    UNION ALL SELECT 'Zero price', count(*) FILTER (WHERE zero_price) FROM ledger
    UNION ALL SELECT 'Analysis-ready positive sales', count(*) FILTER (WHERE ready) FROM ledger
), n AS (SELECT count(*) AS n FROM ledger)
SELECT "check", CAST(rows AS BIGINT) AS rows,
       CAST(CASE WHEN n = 0 THEN 0 ELSE round(100.0 * rows / n, 4) END AS DECIMAL(10,4)) AS percent_of_rows
FROM c, n
