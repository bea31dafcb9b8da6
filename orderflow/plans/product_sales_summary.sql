-- Per sold product: lines, orders, units, revenue, mean line price and list price.
WITH s AS (
    SELECT stock_num, upper(trim(manu_code)) AS manu_code, count(*) AS lines,
           count(DISTINCT order_num) AS orders, sum(quantity) AS units,
           sum(quantity * unit_price) AS revenue, avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price
    FROM order_lines GROUP BY 1, 2
)
SELECT s.stock_num, s.manu_code, CAST(s.lines AS BIGINT) AS lines,
       CAST(s.orders AS BIGINT) AS orders, CAST(s.units AS BIGINT) AS units,
       CAST(s.revenue AS DECIMAL(38, 2)) AS revenue, s.avg_unit_price,
       p.unit_price AS list_price
FROM s LEFT JOIN products p ON p.stock_num = s.stock_num AND p.manu_code = s.manu_code
