-- change of each product's monthly revenue against the preceding month with sales, by volume, price and range
WITH s AS (
    SELECT year_month, coalesce(stock_code, 'NO-CODE') AS code, CAST(sum(quantity) AS HUGEINT) AS units, CAST(sum(gross) AS DECIMAL(38,4)) AS g
    FROM ledger WHERE ready AND is_merchandise AND year_month IS NOT NULL GROUP BY ALL
), months AS (
    SELECT year_month AS ym, lag(year_month) OVER (ORDER BY year_month) AS prev FROM (SELECT DISTINCT year_month FROM s)
), pairs AS (
    SELECT DISTINCT m.ym, m.prev, s.code FROM months m JOIN s ON s.year_month = m.ym OR s.year_month = m.prev WHERE m.prev IS NOT NULL
), b AS (
    SELECT x.ym, x.code, n.g, p.g AS pg, p.units AS pu, (n.units - p.units) * CAST(p.g * 10000 AS HUGEINT) AS top
    FROM pairs x LEFT JOIN s n ON n.year_month = x.ym AND n.code = x.code LEFT JOIN s p ON p.year_month = x.prev AND p.code = x.code
), e AS (
    SELECT ym, code, coalesce(pg, 0) AS pg, coalesce(g, 0) AS g, top IS NOT NULL AS kept,
           CAST(coalesce(CASE WHEN top < 0 THEN -1 ELSE 1 END * ((2 * abs(top) + pu) // (2 * pu)), 0) * 0.0001 AS DECIMAL(38,4)) AS volume
    FROM b
)
SELECT ym AS year_month, code AS stock_code, CAST(pg AS DECIMAL(38,4)) AS previous_revenue, CAST(g AS DECIMAL(38,4)) AS revenue,
       volume AS volume_effect, CAST(CASE WHEN kept THEN g - pg - volume ELSE 0 END AS DECIMAL(38,4)) AS price_effect,
       CAST(CASE WHEN kept THEN 0 ELSE g - pg END AS DECIMAL(38,4)) AS range_effect
FROM e
