-- Products with at least 1% of all order lines, with their line counts.
SELECT stock_num, upper(trim(manu_code)) AS manu_code, CAST(count(*) AS DOUBLE) AS lines
FROM order_lines GROUP BY 1, 2
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
