-- Orders without any order line.
SELECT order_num, customer_num, order_date FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_num = o.order_num)
