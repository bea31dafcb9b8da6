-- Pairs of product types found together in at least 5 order baskets.
WITH b AS (SELECT DISTINCT order_num, stock_num FROM order_lines)
SELECT x.stock_num AS stock_a, y.stock_num AS stock_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON y.order_num = x.order_num AND x.stock_num < y.stock_num
GROUP BY 1, 2 HAVING count(*) >= 5
