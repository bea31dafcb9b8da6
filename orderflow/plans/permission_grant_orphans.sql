-- Distinct grants naming a missing customer or product, with the first reason.
WITH g AS (
    SELECT customer_num, upper(trim(manu_code)) AS manu_code, stock_num, count(*) AS copies
    FROM purchase_permissions GROUP BY 1, 2, 3
), r AS (
    SELECT g.*,
           CASE WHEN customer_num IS NULL THEN 'null customer'
                WHEN customer_num NOT IN (SELECT customer_num FROM shoppers) THEN 'unknown customer'
                WHEN NOT EXISTS (SELECT 1 FROM products p
                                 WHERE p.stock_num = g.stock_num AND p.manu_code = g.manu_code)
                    THEN 'unknown product'
           END AS reason
    FROM g
)
SELECT customer_num, manu_code, stock_num, reason, CAST(copies AS BIGINT) AS copies
FROM r WHERE reason IS NOT NULL
