-- Lines, units and amount of every order, orders without lines included.
WITH t AS (
    SELECT order_num, count(*) AS lines, sum(quantity) AS units,
           sum(quantity * unit_price) AS amount
    FROM order_lines GROUP BY order_num
)
SELECT o.order_num, o.customer_num, o.order_date,
       CAST(coalesce(t.lines, 0) AS BIGINT) AS lines,
       CAST(t.units AS BIGINT) AS units,
       CAST(t.amount AS DECIMAL(38, 2)) AS amount
FROM purchase_orders o LEFT JOIN t ON t.order_num = o.order_num
