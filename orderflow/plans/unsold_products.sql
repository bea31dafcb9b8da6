-- Catalog products no order line has ever sold.
SELECT p.stock_num, p.manu_code, p.unit_price FROM products p
WHERE NOT EXISTS (
    SELECT 1 FROM order_lines l
    WHERE l.stock_num = p.stock_num AND upper(trim(l.manu_code)) = p.manu_code)
