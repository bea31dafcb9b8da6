-- The 10 shoppers with the highest spend.
WITH spend AS (
    SELECT o.customer_num, sum(l.quantity * l.unit_price) AS spend
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
    GROUP BY o.customer_num
), orders AS (
    SELECT customer_num, count(*) AS orders FROM purchase_orders GROUP BY customer_num
), ranked AS (
    SELECT s.customer_num, s.lname, p.spend, o.orders,
           row_number() OVER (ORDER BY p.spend DESC, s.customer_num) AS rank
    FROM shoppers s
    JOIN spend p ON p.customer_num = s.customer_num
    JOIN orders o ON o.customer_num = s.customer_num
    WHERE p.spend IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, customer_num, lname,
       CAST(spend AS DECIMAL(38, 2)) AS spend, CAST(orders AS BIGINT) AS orders
FROM ranked WHERE rank <= 10
