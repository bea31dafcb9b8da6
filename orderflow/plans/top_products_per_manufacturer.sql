-- The 3 products of highest revenue per manufacturer.
WITH r AS (
    SELECT upper(trim(manu_code)) AS manu_code, stock_num, sum(quantity * unit_price) AS revenue
    FROM order_lines GROUP BY 1, 2
), ranked AS (
    SELECT manu_code, stock_num, revenue,
           row_number() OVER (PARTITION BY manu_code ORDER BY revenue DESC, stock_num) AS rank
    FROM r WHERE revenue IS NOT NULL
)
SELECT manu_code, CAST(rank AS INTEGER) AS rank, stock_num,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue
FROM ranked WHERE rank <= 3
