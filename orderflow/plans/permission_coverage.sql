-- Per customer, the share of its order lines covered by a purchase permission.
WITH grants AS (
    SELECT DISTINCT customer_num, stock_num, upper(trim(manu_code)) AS manu_code
    FROM purchase_permissions
), l AS (
    SELECT o.customer_num, l.stock_num, upper(trim(l.manu_code)) AS manu_code
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
    WHERE o.customer_num IS NOT NULL
)
SELECT l.customer_num, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(g.customer_num) AS BIGINT) AS permitted,
       CAST(count(g.customer_num) AS DOUBLE) / count(*) AS share
FROM l LEFT JOIN grants g
  ON g.customer_num = l.customer_num AND g.stock_num = l.stock_num AND g.manu_code = l.manu_code
GROUP BY l.customer_num
