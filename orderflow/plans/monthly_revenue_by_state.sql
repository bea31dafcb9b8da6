-- Active customers, orders and revenue per customer state and month.
SELECT upper(trim(s.state)) AS state, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(count(DISTINCT o.customer_num) AS BIGINT) AS customers,
       CAST(count(DISTINCT o.order_num) AS BIGINT) AS orders,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM order_lines l
JOIN purchase_orders o ON o.order_num = l.order_num
JOIN shoppers s ON s.customer_num = o.customer_num
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
