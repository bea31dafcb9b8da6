-- Orders and distinct ordering customers per order date.
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT customer_num) AS DOUBLE) AS buyers
FROM purchase_orders WHERE order_date IS NOT NULL GROUP BY order_date
