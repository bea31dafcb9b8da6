-- Distinct order-line rows occurring more than once.
SELECT item_num, order_num, stock_num, manu_code, quantity, unit_price, batch_id, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
