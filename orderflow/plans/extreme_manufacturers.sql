-- Units per product type (above 2) of the manufacturers with most and fewest units sold.
WITH l AS (
    SELECT stock_num, upper(trim(manu_code)) AS manu_code, quantity FROM order_lines
), totals AS (
    SELECT manu_code, sum(quantity) AS units FROM l GROUP BY manu_code
    HAVING sum(quantity) IS NOT NULL
), picks AS (
    (SELECT manu_code FROM totals ORDER BY units DESC, manu_code LIMIT 1)
    UNION
    (SELECT manu_code FROM totals ORDER BY units ASC, manu_code LIMIT 1)
)
SELECT l.manu_code, m.manu_name, l.stock_num, t.description,
       CAST(sum(l.quantity) AS BIGINT) AS units
FROM l
JOIN picks p ON p.manu_code = l.manu_code
JOIN manufacturers m ON m.manu_code = l.manu_code
JOIN product_types t ON t.stock_num = l.stock_num
GROUP BY l.manu_code, m.manu_name, l.stock_num, t.description
HAVING sum(l.quantity) > 2
