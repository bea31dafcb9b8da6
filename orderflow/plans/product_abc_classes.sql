-- Classes of the revenue ranking: the first 80% of revenue, the next 15% and the rest.
WITH listed AS (
    SELECT manu_code FROM products GROUP BY manu_code HAVING count(*) >= 10
), ranking AS (
    SELECT l.stock_num, upper(trim(l.manu_code)) AS manu_code, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(12, 2)) AS revenue
    FROM order_lines l
    WHERE upper(trim(l.manu_code)) IN (SELECT manu_code FROM listed)
      AND upper(trim(l.manu_code)) IN (SELECT manu_code FROM manufacturers)
      AND l.stock_num IN (SELECT stock_num FROM product_types)
    GROUP BY ALL
), summed AS (
    SELECT *, greatest(coalesce(revenue, 0), 0) AS earned,
           sum(greatest(coalesce(revenue, 0), 0)) OVER (ORDER BY revenue DESC NULLS LAST, stock_num, manu_code ROWS UNBOUNDED PRECEDING) AS running_revenue,
           sum(greatest(coalesce(revenue, 0), 0)) OVER () AS total
    FROM ranking
)
SELECT stock_num, manu_code, revenue, CAST(running_revenue AS DECIMAL(38, 2)) AS running_revenue,
       CASE WHEN earned = 0 THEN 'C'
            WHEN running_revenue - earned < 0.80 * total THEN 'A'
            WHEN running_revenue - earned < 0.95 * total THEN 'B'
            ELSE 'C' END AS class
FROM summed
