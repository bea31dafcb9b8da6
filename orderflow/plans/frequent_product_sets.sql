-- Sets of 1 to 3 product types in at least ceil(0.001 * baskets) baskets.
WITH b AS (SELECT DISTINCT order_num, stock_num FROM order_lines),
t AS (SELECT greatest(1, CAST(ceil(0.001 * count(DISTINCT order_num)) AS BIGINT)) AS n FROM b),
ones AS (
    SELECT [stock_num] AS items, count(*) AS orders FROM b GROUP BY stock_num
    HAVING count(*) >= (SELECT n FROM t)
), twos AS (
    SELECT [x.stock_num, y.stock_num] AS items, count(*) AS orders
    FROM b x JOIN b y ON y.order_num = x.order_num AND x.stock_num < y.stock_num
    GROUP BY x.stock_num, y.stock_num HAVING count(*) >= (SELECT n FROM t)
), threes AS (
    SELECT [x.stock_num, y.stock_num, z.stock_num] AS items, count(*) AS orders
    FROM b x
    JOIN b y ON y.order_num = x.order_num AND x.stock_num < y.stock_num
    JOIN b z ON z.order_num = x.order_num AND y.stock_num < z.stock_num
    GROUP BY x.stock_num, y.stock_num, z.stock_num HAVING count(*) >= (SELECT n FROM t)
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(orders AS BIGINT) AS orders
FROM (SELECT * FROM ones UNION ALL SELECT * FROM twos UNION ALL SELECT * FROM threes)
