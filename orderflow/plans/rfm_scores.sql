-- Recency, frequency and monetary values with 1-5 scores, as of 2027-01-01.
WITH per_order AS (
    SELECT order_num, sum(quantity * unit_price) AS amount FROM order_lines GROUP BY order_num
), v AS (
    SELECT o.customer_num,
           CAST(date_diff('day', max(o.order_date), DATE '2027-01-01') AS INTEGER) AS recency_days,
           CAST(count(*) AS BIGINT) AS frequency,
           CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38, 2)) AS monetary
    FROM purchase_orders o LEFT JOIN per_order p ON p.order_num = o.order_num
    WHERE o.order_date IS NOT NULL
      AND o.customer_num IN (SELECT customer_num FROM shoppers)
    GROUP BY o.customer_num
), n AS (SELECT count(*) AS n FROM v)
SELECT customer_num, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_num) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_num) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_num) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM v
