-- The catalog view: products with known type and manufacturer.
SELECT p.stock_num, t.description, p.manu_code, m.manu_name, p.unit_price
FROM products p
JOIN product_types t ON t.stock_num = p.stock_num
JOIN manufacturers m ON m.manu_code = p.manu_code
