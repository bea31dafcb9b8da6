-- The catalog view after applying the view inserts (new manufacturers named by their first row).
WITH new_makers AS (
    SELECT manu_code, manu_name FROM (
        SELECT manu_code, manu_name, row_number() OVER (PARTITION BY manu_code ORDER BY seq) AS rn
        FROM catalog_inserts WHERE manu_code NOT IN (SELECT manu_code FROM manufacturers)
    ) WHERE rn = 1
), makers AS (
    SELECT manu_code, manu_name FROM manufacturers UNION ALL SELECT manu_code, manu_name FROM new_makers
), prods AS (
    SELECT stock_num, manu_code, unit_price FROM products
    UNION ALL SELECT stock_num, manu_code, unit_price FROM catalog_inserts
)
SELECT p.stock_num, t.description, p.manu_code, m.manu_name, p.unit_price
FROM prods p
JOIN product_types t ON t.stock_num = p.stock_num
JOIN makers m ON m.manu_code = p.manu_code
