-- Statistics of every customer of the next customer table, over the order lines that a night's load accepts.
WITH feed AS (
    SELECT * FROM customer_feed
    WHERE customer_num IS NOT NULL AND coalesce(length(lname), 0) <= 15
      AND coalesce(length(fname), 0) <= 15 AND coalesce(length(company), 0) <= 20
), news AS (
    SELECT customer_num, lname, company FROM feed QUALIFY row_number() OVER (PARTITION BY customer_num ORDER BY seq DESC) = 1
), customers AS (
    SELECT * FROM news
    UNION ALL
    SELECT customer_num, lname, company FROM shoppers WHERE customer_num NOT IN (SELECT customer_num FROM news)
), clean AS (
    SELECT DISTINCT l.*, o.customer_num FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
    WHERE l.quantity > 0 AND l.unit_price IS NOT NULL
), rejected AS (
    SELECT batch_id FROM clean c
    WHERE NOT EXISTS (
        SELECT 1 FROM purchase_permissions g
        WHERE g.customer_num = c.customer_num AND g.stock_num = c.stock_num AND upper(trim(g.manu_code)) = upper(trim(c.manu_code)))
), types AS (
    SELECT customer_num, count(DISTINCT stock_num) AS n FROM clean
    WHERE batch_id NOT IN (SELECT batch_id FROM rejected) GROUP BY customer_num
), ordered AS (
    SELECT customer_num, count(*) AS n, max(order_date) AS maxdate FROM purchase_orders GROUP BY customer_num
)
SELECT c.customer_num, c.lname, c.company, CAST(coalesce(o.n, 0) AS INTEGER) AS ordersqty, o.maxdate,
       CAST(coalesce(t.n, 0) AS INTEGER) AS uniqueProducts
FROM customers c LEFT JOIN ordered o ON o.customer_num = c.customer_num LEFT JOIN types t ON t.customer_num = c.customer_num
