-- Order lines whose order does not exist, grouped by the missing number.
SELECT order_num, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       min(loaded_at) AS first_loaded
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_num = l.order_num)
GROUP BY order_num
