-- Moves between makers from one purchase date of a product type to the next.
WITH bought AS (
    SELECT DISTINCT customer_num, stock_num, order_date, upper(trim(manu_code)) AS maker
    FROM order_lines JOIN purchase_orders USING (order_num)
    WHERE customer_num IS NOT NULL AND order_date IS NOT NULL
), dates AS (
    SELECT customer_num, stock_num, order_date,
           lead(order_date) OVER (PARTITION BY customer_num, stock_num ORDER BY order_date) AS next_date
    FROM (SELECT DISTINCT customer_num, stock_num, order_date FROM bought)
), moves AS (
    SELECT a.maker AS from_manu, b.maker AS to_manu, d.customer_num
    FROM dates d JOIN bought a USING (customer_num, stock_num, order_date)
    JOIN bought b ON b.customer_num = d.customer_num AND b.stock_num = d.stock_num AND b.order_date = d.next_date
)
SELECT from_manu, to_manu, count(*) AS moves, count(DISTINCT customer_num) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_manu) AS share
FROM moves GROUP BY from_manu, to_manu
