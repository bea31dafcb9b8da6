-- Every order line whose customer lacks permission for its product, with the message.
WITH g AS (
    SELECT DISTINCT customer_num, stock_num, upper(trim(manu_code)) AS manu_code FROM purchase_permissions
)
SELECT l.batch_id, l.order_num, l.item_num, l.stock_num, upper(trim(l.manu_code)) AS manu_code,
       o.customer_num,
       'El cliente ' || CAST(o.customer_num AS VARCHAR) || ' no tiene permisos para comprar este producto' AS message
FROM order_lines l
LEFT JOIN purchase_orders o ON o.order_num = l.order_num
LEFT JOIN g ON g.customer_num = o.customer_num AND g.stock_num = l.stock_num
           AND g.manu_code = upper(trim(l.manu_code))
WHERE g.customer_num IS NULL
