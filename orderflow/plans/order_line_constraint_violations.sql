-- Order lines against the items table's declared rules: one row per key and rule.
WITH l AS (
    SELECT order_num, item_num, stock_num, upper(trim(manu_code)) AS manu_code, quantity, unit_price,
           count(*) OVER (PARTITION BY order_num, item_num) AS key_rows
    FROM order_lines
), checks AS (
    SELECT order_num, item_num, 'duplicate key' AS rule FROM l WHERE key_rows > 1
    UNION ALL SELECT order_num, item_num, 'null quantity' FROM l WHERE quantity IS NULL
    UNION ALL SELECT order_num, item_num, 'null price' FROM l WHERE unit_price IS NULL
    UNION ALL SELECT order_num, item_num, 'quantity not positive' FROM l WHERE quantity <= 0
    UNION ALL SELECT order_num, item_num, 'unknown order' FROM l
        WHERE order_num NOT IN (SELECT order_num FROM purchase_orders)
    UNION ALL SELECT order_num, item_num, 'unknown product' FROM l
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.stock_num = l.stock_num AND p.manu_code = l.manu_code)
)
SELECT order_num, item_num, rule, CAST(count(*) AS BIGINT) AS rows FROM checks GROUP BY ALL
