-- The product table after its update statements.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stock_num, manu_code ORDER BY stmt_at DESC, stmt_id DESC, image) AS n
    FROM product_images
), latest AS (SELECT * FROM ranked WHERE n = 1)
SELECT stock_num, manu_code, unit_price, unit_code, status, CAST(NULL AS BIGINT) AS stmt_id
FROM products p WHERE NOT EXISTS (SELECT 1 FROM latest i WHERE i.stock_num = p.stock_num AND i.manu_code = p.manu_code)
UNION ALL
SELECT i.stock_num, i.manu_code, i.unit_price, i.unit_code, p.status, i.stmt_id
FROM latest i LEFT JOIN products p ON i.stock_num = p.stock_num AND i.manu_code = p.manu_code
WHERE i.image = 'after'
