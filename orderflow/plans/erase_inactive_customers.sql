-- Customers, without personal data where nothing was heard of them since 2022.
WITH active AS (
    SELECT customer_num FROM purchase_orders WHERE order_date IS NULL OR order_date >= DATE '2022-01-01'
    UNION SELECT customer_num FROM customer_feed WHERE received_at >= TIMESTAMP '2022-01-01'
), marked AS (
    SELECT s.*, NOT EXISTS (SELECT 1 FROM active a WHERE a.customer_num = s.customer_num) AS erased FROM shoppers s
)
SELECT customer_num, if(erased, NULL, fname) AS fname, if(erased, NULL, lname) AS lname,
       if(erased, NULL, company) AS company, if(erased, NULL, address1) AS address1,
       if(erased, NULL, address2) AS address2, if(erased, NULL, city) AS city, state,
       if(erased, NULL, zipcode) AS zipcode, if(erased, NULL, phone) AS phone, status, erased
FROM marked
