-- Day gaps between each customer's consecutive distinct order dates.
WITH d AS (
    SELECT DISTINCT customer_num, order_date FROM purchase_orders
    WHERE customer_num IS NOT NULL AND order_date IS NOT NULL
), g AS (
    SELECT customer_num,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_num ORDER BY order_date), order_date) AS gap
    FROM d
)
SELECT customer_num, CAST(count(*) AS BIGINT) AS gaps, avg(gap) AS avg_gap_days,
       CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY customer_num
