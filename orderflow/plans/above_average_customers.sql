-- Customers of zip prefix 94 with at least 2 orders whose spend per order is
-- above the spend per order over all order lines (cross-multiplied).
WITH per_order AS (
    SELECT order_num, sum(quantity * unit_price) AS order_spend
    FROM order_lines GROUP BY order_num
), overall AS (
    SELECT sum(order_spend) AS all_spend, count(*) AS all_orders FROM per_order
), per_customer AS (
    SELECT o.customer_num, sum(p.order_spend) AS total_spend, count(*) AS customer_orders
    FROM per_order p JOIN purchase_orders o ON o.order_num = p.order_num
    GROUP BY o.customer_num
)
SELECT s.customer_num, s.lname, s.fname,
       CAST(c.total_spend AS DECIMAL(38, 2)) AS total_spend,
       CAST(c.customer_orders AS BIGINT) AS customer_orders,
       (SELECT CAST(count(DISTINCT order_num) AS BIGINT) FROM purchase_orders) AS total_orders
FROM shoppers s
JOIN per_customer c ON c.customer_num = s.customer_num
CROSS JOIN overall g
WHERE starts_with(trim(s.zipcode), '94')
  AND c.customer_orders >= 2
  AND c.total_spend IS NOT NULL
  AND c.total_spend * g.all_orders > g.all_spend * c.customer_orders
