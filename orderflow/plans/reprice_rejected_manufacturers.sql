-- Manufacturers whose repriced products would exceed 9999.99.
WITH u AS (
    SELECT stock_num, upper(trim(manu_code)) AS manu_code, sum(quantity) AS units
    FROM order_lines GROUP BY 1, 2
), priced AS (
    SELECT p.manu_code,
           CAST(CASE WHEN u.units >= 500 THEN p.unit_price * 1.080 ELSE p.unit_price * 1.100 END
                AS DECIMAL(12, 2)) AS new_price
    FROM products p LEFT JOIN u ON u.stock_num = p.stock_num AND u.manu_code = p.manu_code
)
SELECT manu_code, CAST(count(*) AS BIGINT) AS bad_products,
       'Error con el fabricante ' || manu_code AS message
FROM priced WHERE new_price > 9999.99 GROUP BY manu_code
