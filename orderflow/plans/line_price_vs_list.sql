-- Line prices against catalog list prices, per product with a positive list price.
SELECT p.stock_num, p.manu_code, p.unit_price AS list_price,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.unit_price < p.unit_price) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE l.unit_price > p.unit_price) AS BIGINT) AS above,
       avg(CAST(l.unit_price AS DOUBLE) / CAST(p.unit_price AS DOUBLE)) AS mean_ratio
FROM products p
JOIN order_lines l ON l.stock_num = p.stock_num AND upper(trim(l.manu_code)) = p.manu_code
WHERE p.unit_price > 0 AND l.unit_price IS NOT NULL
GROUP BY p.stock_num, p.manu_code, p.unit_price
