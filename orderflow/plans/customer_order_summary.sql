-- One profile row per shopper.
WITH per_order AS (
    SELECT order_num, count(*) AS lines, sum(quantity) AS units,
           sum(quantity * unit_price) AS spend
    FROM order_lines GROUP BY order_num
), per_customer AS (
    SELECT o.customer_num, count(*) AS orders, count(p.lines) AS orders_with_lines,
           sum(p.lines) AS lines, sum(p.units) AS units, sum(p.spend) AS spend,
           min(o.order_date) AS first_order, max(o.order_date) AS last_order
    FROM purchase_orders o LEFT JOIN per_order p ON p.order_num = o.order_num
    GROUP BY o.customer_num
), types AS (
    SELECT o.customer_num, count(DISTINCT l.stock_num) AS types
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
    GROUP BY o.customer_num
)
SELECT s.customer_num,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(c.orders_with_lines, 0) AS BIGINT) AS orders_with_lines,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CAST(c.units AS BIGINT) AS units,
       CAST(c.spend AS DECIMAL(38, 2)) AS spend,
       c.first_order, c.last_order,
       CAST(coalesce(t.types, 0) AS BIGINT) AS types
FROM shoppers s
LEFT JOIN per_customer c ON c.customer_num = s.customer_num
LEFT JOIN types t ON t.customer_num = s.customer_num
