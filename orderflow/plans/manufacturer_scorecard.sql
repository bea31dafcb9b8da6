-- Per manufacturer: listed and sold products, lines, units, revenue, rank and share.
WITH sales AS (
    SELECT upper(trim(manu_code)) AS manu_code, count(DISTINCT stock_num) AS sold,
           count(*) AS lines, sum(quantity) AS units, sum(quantity * unit_price) AS revenue
    FROM order_lines GROUP BY 1
), listed AS (
    SELECT manu_code, count(*) AS listed FROM products GROUP BY manu_code
), card AS (
    SELECT m.manu_code, m.manu_name, m.lead_time,
           coalesce(l.listed, 0) AS listed, coalesce(s.sold, 0) AS sold,
           coalesce(s.lines, 0) AS lines, s.units, s.revenue
    FROM manufacturers m
    LEFT JOIN listed l ON l.manu_code = m.manu_code
    LEFT JOIN sales s ON s.manu_code = m.manu_code
)
SELECT manu_code, manu_name, lead_time,
       CAST(listed AS BIGINT) AS listed, CAST(sold AS BIGINT) AS sold,
       CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue,
       CASE WHEN revenue IS NULL THEN NULL ELSE
           CAST(1 + (SELECT count(*) FROM card c2 WHERE c2.revenue > card.revenue) AS INTEGER) END AS revenue_rank,
       CAST(revenue AS DOUBLE) / (SELECT sum(CAST(revenue AS DOUBLE)) FROM card) AS share
FROM card
