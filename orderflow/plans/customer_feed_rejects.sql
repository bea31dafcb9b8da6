-- Distinct feed rows breaking a rule, with the first rule broken.
WITH f AS (SELECT DISTINCT * FROM customer_feed),
r AS (
    SELECT seq, customer_num,
           CASE WHEN customer_num IS NULL THEN 'null key'
                WHEN length(lname) > 15 THEN 'lname too long'
                WHEN length(fname) > 15 THEN 'fname too long'
                WHEN length(company) > 20 THEN 'company too long' END AS reason
    FROM f
)
SELECT seq, customer_num, reason FROM r WHERE reason IS NOT NULL
