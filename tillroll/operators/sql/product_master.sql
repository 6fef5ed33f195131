-- one agreed name per stock code, by the number of lines that carry it
WITH names AS (
    SELECT stock_code, CASE WHEN trim(description, {ws}) <> '' THEN description_clean END AS name, count(*) AS n,
           sum(CASE WHEN ready THEN quantity ELSE 0 END) AS units, sum(CASE WHEN ready THEN gross ELSE 0 END) AS gross
    FROM ledger WHERE stock_code IS NOT NULL GROUP BY ALL
), best AS (
    SELECT stock_code, name AS product_name FROM names WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, name) = 1
)
SELECT stock_code, coalesce(any_value(product_name), 'UNKNOWN PRODUCT [' || stock_code || ']') AS product_name,
       coalesce(list(name ORDER BY name) FILTER (WHERE name <> product_name), []) AS other_names,
       CAST(sum(n) AS BIGINT) AS lines, CAST(coalesce(sum(n) FILTER (WHERE name IS NULL), 0) AS BIGINT) AS unnamed_lines,
       CAST(sum(units) AS BIGINT) AS units_sold, CAST(sum(gross) AS DECIMAL(38, 4)) AS revenue
FROM names LEFT JOIN best USING (stock_code) GROUP BY stock_code
