-- Total line spend, orders having lines, spend per order and count of all orders.
WITH p AS (
    SELECT order_num, sum(quantity * unit_price) AS s FROM order_lines GROUP BY order_num
), g AS (
    SELECT sum(s) AS total_spend, count(*) AS n FROM p
)
SELECT CAST(total_spend AS DECIMAL(38, 2)) AS total_spend,
       CAST(n AS BIGINT) AS orders_with_lines,
       CASE WHEN total_spend IS NULL OR total_spend = 0 OR n = 0 THEN NULL
            ELSE CAST(total_spend AS DOUBLE) / n END AS spend_per_order,
       (SELECT CAST(count(DISTINCT order_num) AS BIGINT) FROM purchase_orders) AS total_orders
FROM g
