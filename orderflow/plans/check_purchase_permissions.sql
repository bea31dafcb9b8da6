-- Per insert statement: lines, lines without a permission, and whether it is accepted.
WITH g AS (
    SELECT DISTINCT customer_num, stock_num, upper(trim(manu_code)) AS manu_code FROM purchase_permissions
), c AS (
    SELECT l.batch_id, g.customer_num IS NULL AS violates
    FROM order_lines l
    LEFT JOIN purchase_orders o ON o.order_num = l.order_num
    LEFT JOIN g ON g.customer_num = o.customer_num AND g.stock_num = l.stock_num
               AND g.manu_code = upper(trim(l.manu_code))
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE violates) AS BIGINT) AS violations,
       count(*) FILTER (WHERE violates) = 0 AS accepted
FROM c GROUP BY batch_id
