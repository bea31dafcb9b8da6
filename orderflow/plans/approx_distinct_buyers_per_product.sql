-- Distinct customers per sold product, through the orders of its lines.
SELECT l.stock_num, upper(trim(l.manu_code)) AS manu_code,
       CAST(count(DISTINCT o.customer_num) AS DOUBLE) AS buyers
FROM order_lines l LEFT JOIN purchase_orders o ON o.order_num = l.order_num
GROUP BY 1, 2
