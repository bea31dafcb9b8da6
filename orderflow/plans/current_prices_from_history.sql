-- Latest active logged price per product, against the catalog price.
WITH a AS (
    SELECT *, row_number() OVER (PARTITION BY stock_num, manu_code
                                 ORDER BY fechahora DESC, stock_historia_id DESC) AS rn,
           count(*) OVER (PARTITION BY stock_num, manu_code) AS changes
    FROM price_history WHERE estado = 'A'
)
SELECT a.stock_num, a.manu_code, a.unit_price_new AS price, a.fechahora AS changed_at,
       CAST(a.changes AS BIGINT) AS changes, p.unit_price AS catalog_price,
       a.unit_price_new = p.unit_price AS matches
FROM a LEFT JOIN products p ON p.stock_num = a.stock_num AND p.manu_code = a.manu_code
WHERE a.rn = 1
