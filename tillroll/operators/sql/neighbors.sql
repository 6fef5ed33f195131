-- Cosine top-5 neighbours per well-supported product (brute force over customer pairs).
WITH l AS (
    SELECT description_clean AS p, customer_key AS c, quantity AS q FROM ledger WHERE rec_eligible AND is_merchandise
), sp AS (SELECT p FROM l GROUP BY p HAVING count(DISTINCT c) >= 5),
w AS (SELECT p, c, ln(1 + greatest(CAST(sum(q) AS DOUBLE), 1)) AS w FROM l WHERE p IN (SELECT p FROM sp) GROUP BY p, c),
n AS (SELECT p, sqrt(sum(w * w)) AS norm FROM w GROUP BY p),
pr AS (
    SELECT a.p AS p1, b.p AS p2, sum(a.w * b.w) AS dot, count(*) AS shared
    FROM w a JOIN w b ON a.c = b.c AND a.p <> b.p GROUP BY 1, 2
), s AS (
    SELECT p1, p2, least(1.0, greatest(0.0, dot / (n1.norm * n2.norm))) AS sim, shared
    FROM pr JOIN n n1 ON n1.p = pr.p1 JOIN n n2 ON n2.p = pr.p2
), r AS (SELECT *, row_number() OVER (PARTITION BY p1 ORDER BY round(sim, 9) DESC, p2) AS rk FROM s)
SELECT p1 AS product, CAST(rk AS INTEGER) AS rank, p2 AS recommended_product, sim AS similarity,
       CAST(shared AS BIGINT) AS shared_customers
FROM r WHERE rk <= 5
