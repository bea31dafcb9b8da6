-- One history row per changed price of an update statement, ids after the log's maximum.
WITH b AS (SELECT * FROM product_images WHERE image = 'before'),
a AS (SELECT * FROM product_images WHERE image = 'after'),
pairs AS (
    SELECT a.stmt_id, a.stock_num, a.manu_code, a.stmt_at, a.stmt_user,
           b.unit_price AS unit_price_old, a.unit_price AS unit_price_new
    FROM b JOIN a ON a.stmt_id = b.stmt_id AND a.stock_num = b.stock_num AND a.manu_code = b.manu_code
    WHERE b.unit_price <> a.unit_price
)
SELECT CAST((SELECT coalesce(max(stock_historia_id), 0) FROM price_history)
            + row_number() OVER (ORDER BY stmt_id, stock_num, manu_code) AS BIGINT) AS stock_historia_id,
       stock_num, manu_code, stmt_at AS fechahora, stmt_user AS usuario,
       unit_price_old, unit_price_new, 'A' AS estado, stmt_id
FROM pairs
