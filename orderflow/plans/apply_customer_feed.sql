-- Next customer table after applying the valid feed rows in seq order.
WITH f AS (SELECT DISTINCT * FROM customer_feed),
good AS (
    SELECT * FROM f
    WHERE customer_num IS NOT NULL AND coalesce(length(lname), 0) <= 15
      AND coalesce(length(fname), 0) <= 15 AND coalesce(length(company), 0) <= 20
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_num ORDER BY seq DESC) AS rn FROM good
    ) WHERE rn = 1
)
SELECT coalesce(s.customer_num, l.customer_num) AS customer_num,
       CASE WHEN l.customer_num IS NOT NULL THEN l.fname ELSE s.fname END AS fname,
       CASE WHEN l.customer_num IS NOT NULL THEN l.lname ELSE s.lname END AS lname,
       CASE WHEN l.customer_num IS NOT NULL THEN l.company ELSE s.company END AS company,
       s.address1, s.address2, s.city, s.state, s.zipcode, s.phone, s.status
FROM shoppers s FULL OUTER JOIN last l ON l.customer_num = s.customer_num
