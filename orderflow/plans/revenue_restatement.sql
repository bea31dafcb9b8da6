-- Monthly revenue as booked at the end of the month, and its later changes.
WITH loads AS (
    SELECT l.*, coalesce(quantity * unit_price, 0) AS value, date_trunc('month', o.order_date) AS month,
           l.loaded_at < date_trunc('month', o.order_date) + INTERVAL 1 MONTH AS in_time
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchase_orders o ON o.order_num = l.order_num
    WHERE o.order_date IS NOT NULL
), latest AS (
    SELECT *, max(loaded_at) OVER line AS last_at, max(loaded_at) FILTER (in_time) OVER line AS booked_at
    FROM loads WINDOW line AS (PARTITION BY order_num, item_num)
), lines AS (
    SELECT month, order_num, item_num, sum(value) FILTER (loaded_at = last_at) AS restated,
           sum(value) FILTER (loaded_at = booked_at) AS booked, bool_or(NOT in_time) AS changed
    FROM latest GROUP BY month, order_num, item_num
)
SELECT CAST(month AS DATE) AS month, coalesce(sum(booked), 0) AS booked,
       coalesce(sum(restated) FILTER (booked IS NULL), 0) AS late,
       coalesce(sum(restated - booked) FILTER (changed), 0) AS corrected, sum(restated) AS restated,
       count(*) FILTER (booked IS NULL) AS late_lines, count(*) FILTER (changed AND booked IS NOT NULL) AS corrected_lines
FROM lines GROUP BY month
