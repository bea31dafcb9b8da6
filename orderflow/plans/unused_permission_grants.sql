-- Grants that no order line of that customer has used.
WITH g AS (
    SELECT customer_num, upper(trim(manu_code)) AS manu_code, stock_num, count(*) AS copies
    FROM purchase_permissions WHERE customer_num IS NOT NULL GROUP BY 1, 2, 3
), used AS (
    SELECT DISTINCT o.customer_num, upper(trim(l.manu_code)) AS manu_code, l.stock_num
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
)
SELECT g.customer_num, g.manu_code, g.stock_num, CAST(g.copies AS BIGINT) AS copies FROM g
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.customer_num = g.customer_num
                  AND u.manu_code = g.manu_code AND u.stock_num = g.stock_num)
