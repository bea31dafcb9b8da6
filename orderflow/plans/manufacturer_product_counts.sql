-- Listed and sold products per manufacturer and the 10-product listing test.
WITH sold_keys AS (
    SELECT DISTINCT stock_num, upper(trim(manu_code)) AS manu_code FROM order_lines
), listed AS (
    SELECT manu_code, count(*) AS n FROM products GROUP BY manu_code
), sold AS (
    SELECT p.manu_code, count(DISTINCT p.stock_num) AS n
    FROM products p
    JOIN sold_keys k ON k.stock_num = p.stock_num AND k.manu_code = p.manu_code
    GROUP BY p.manu_code
)
SELECT m.manu_code, m.manu_name,
       CAST(coalesce(l.n, 0) AS BIGINT) AS listed,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sold,
       coalesce(l.n, 0) >= 10 AS qualifies
FROM manufacturers m
LEFT JOIN listed l ON l.manu_code = m.manu_code
LEFT JOIN sold s ON s.manu_code = m.manu_code
