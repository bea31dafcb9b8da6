-- Revenue and units per sold product of manufacturers listing at least 10 products.
WITH qualifying AS (
    SELECT manu_code FROM products GROUP BY manu_code HAVING count(*) >= 10
), l AS (
    SELECT stock_num, upper(trim(manu_code)) AS manu_code, quantity, unit_price FROM order_lines
)
SELECT l.stock_num, l.manu_code, t.description, m.manu_name,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(12, 2)) AS revenue,
       CAST(sum(l.quantity) AS INTEGER) AS units
FROM l
JOIN qualifying q ON q.manu_code = l.manu_code
JOIN product_types t ON t.stock_num = l.stock_num
JOIN manufacturers m ON m.manu_code = l.manu_code
GROUP BY l.stock_num, l.manu_code, t.description, m.manu_name
