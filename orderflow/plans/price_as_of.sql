-- Each catalog product's price at 2024-01-01 from the active price history.
WITH h AS (SELECT * FROM price_history WHERE estado = 'A'),
last_before AS (
    SELECT stock_num, manu_code, unit_price_new,
           row_number() OVER (PARTITION BY stock_num, manu_code ORDER BY fechahora DESC, stock_historia_id DESC) AS rn
    FROM h WHERE fechahora <= TIMESTAMP '2024-01-01 00:00:00'
), first_after AS (
    SELECT stock_num, manu_code, unit_price_old,
           row_number() OVER (PARTITION BY stock_num, manu_code ORDER BY fechahora, stock_historia_id) AS rn
    FROM h WHERE fechahora > TIMESTAMP '2024-01-01 00:00:00'
)
SELECT p.stock_num, p.manu_code,
       CASE WHEN lb.rn IS NOT NULL THEN lb.unit_price_new
            WHEN fa.rn IS NOT NULL THEN fa.unit_price_old
            ELSE p.unit_price END AS price,
       CASE WHEN lb.rn IS NOT NULL THEN 'history'
            WHEN fa.rn IS NOT NULL THEN 'before_first_change'
            ELSE 'catalog' END AS source
FROM products p
LEFT JOIN last_before lb ON lb.stock_num = p.stock_num AND lb.manu_code = p.manu_code AND lb.rn = 1
LEFT JOIN first_after fa ON fa.stock_num = p.stock_num AND fa.manu_code = p.manu_code AND fa.rn = 1
