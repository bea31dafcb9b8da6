-- Products sold in order lines that the catalog does not list.
WITH l AS (SELECT stock_num, upper(trim(manu_code)) AS manu_code, quantity FROM order_lines)
SELECT stock_num, manu_code, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.stock_num = l.stock_num AND p.manu_code = l.manu_code)
GROUP BY stock_num, manu_code
