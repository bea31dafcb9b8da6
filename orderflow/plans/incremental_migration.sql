-- Customers not yet marked as migrated, with the target table of each.
WITH spend AS (
    SELECT o.customer_num, sum(l.quantity * l.unit_price) AS spend
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num GROUP BY o.customer_num
)
SELECT CASE WHEN upper(trim(s.state)) = 'CA' THEN 'home' WHEN p.spend > 999 THEN 'high' ELSE 'low' END AS route,
       s.customer_num, fname, lname, company, address1, address2, city, state, zipcode, phone
FROM shoppers s LEFT JOIN spend p ON p.customer_num = s.customer_num
WHERE s.status IS DISTINCT FROM 'P'
