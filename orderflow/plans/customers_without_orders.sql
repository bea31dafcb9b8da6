-- Shoppers who never placed an order.
SELECT customer_num, lname, fname, state FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_num = s.customer_num)
