-- Line keys carried by more than one distinct row.
WITH v AS (
    SELECT order_num, item_num, count(*) AS n FROM order_lines
    GROUP BY item_num, order_num, stock_num, manu_code, quantity, unit_price, batch_id, loaded_at
)
SELECT order_num, item_num, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY order_num, item_num HAVING count(*) > 1
