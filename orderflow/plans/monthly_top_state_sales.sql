-- For types in the revenue ranking (min 10 products) and customers of the most
-- populous state: orders, units and revenue per description, month and customer.
WITH qualifying AS (
    SELECT manu_code FROM products GROUP BY manu_code HAVING count(*) >= 10
), ranked_types AS (
    SELECT DISTINCT l.stock_num
    FROM order_lines l
    JOIN qualifying q ON q.manu_code = upper(trim(l.manu_code))
    JOIN product_types t ON t.stock_num = l.stock_num
    JOIN manufacturers m ON m.manu_code = upper(trim(l.manu_code))
), top_state AS (
    SELECT upper(trim(state)) AS state FROM shoppers WHERE state IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), customers AS (
    SELECT customer_num, lname || ', ' || fname AS customer_name
    FROM shoppers WHERE upper(trim(state)) = (SELECT state FROM top_state)
)
SELECT t.description, CAST(month(o.order_date) AS INTEGER) AS month,
       c.customer_num, c.customer_name,
       CAST(count(DISTINCT l.order_num) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM order_lines l
JOIN purchase_orders o ON o.order_num = l.order_num
JOIN customers c ON c.customer_num = o.customer_num
JOIN product_types t ON t.stock_num = l.stock_num
WHERE l.stock_num IN (SELECT stock_num FROM ranked_types)
GROUP BY t.description, month(o.order_date), c.customer_num, c.customer_name
