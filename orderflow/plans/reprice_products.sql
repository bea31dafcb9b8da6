-- High- and low-volume price lists (+8% at 500 units or more, +10% otherwise),
-- dropping every manufacturer with a new price above 9999.99.
WITH u AS (
    SELECT stock_num, upper(trim(manu_code)) AS manu_code, sum(quantity) AS units
    FROM order_lines GROUP BY 1, 2
), priced AS (
    SELECT p.stock_num, p.manu_code, p.unit_code,
           CASE WHEN u.units >= 500 THEN 'high' ELSE 'low' END AS list,
           CAST(CASE WHEN u.units >= 500 THEN p.unit_price * 1.080 ELSE p.unit_price * 1.100 END
                AS DECIMAL(12, 2)) AS new_price
    FROM products p LEFT JOIN u ON u.stock_num = p.stock_num AND u.manu_code = p.manu_code
)
SELECT list, stock_num, manu_code, CAST(new_price AS DECIMAL(6, 2)) AS unit_price, unit_code
FROM priced
WHERE manu_code NOT IN (SELECT manu_code FROM priced WHERE new_price > 9999.99)
