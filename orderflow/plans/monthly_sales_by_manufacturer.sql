-- Orders, units and revenue per manufacturer and month of the order date.
SELECT upper(trim(l.manu_code)) AS manu_code, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(count(DISTINCT l.order_num) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
