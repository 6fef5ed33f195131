-- Dashboard filter choices present in the ledger.
SELECT 'date_min' AS facet, strftime(min(purchase_date), '%Y-%m-%d') AS value FROM tagged
WHERE purchase_date IS NOT NULL HAVING count(*) > 0
UNION ALL
SELECT 'date_max', strftime(max(purchase_date), '%Y-%m-%d') FROM tagged
WHERE purchase_date IS NOT NULL HAVING count(*) > 0
UNION ALL
SELECT DISTINCT 'market', country_clean FROM tagged
UNION ALL
SELECT DISTINCT 'segment', customer_segment FROM tagged
