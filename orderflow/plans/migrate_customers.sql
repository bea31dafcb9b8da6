-- Route every shopper to the home-state (CA), high-spend (> 999) or low-spend table.
WITH spend AS (
    SELECT o.customer_num, sum(l.quantity * l.unit_price) AS spend
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
    GROUP BY o.customer_num
)
SELECT CASE WHEN upper(trim(s.state)) = 'CA' THEN 'home'
            WHEN p.spend > 999 THEN 'high'
            ELSE 'low' END AS route,
       s.customer_num, s.fname, s.lname, s.company, s.address1, s.address2,
       s.city, s.state, s.zipcode, s.phone
FROM shoppers s LEFT JOIN spend p ON p.customer_num = s.customer_num
