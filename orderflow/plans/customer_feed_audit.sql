-- One audit row (I or M) per valid feed row, ids in seq order from 1.
WITH f AS (SELECT DISTINCT * FROM customer_feed),
good AS (
    SELECT * FROM f
    WHERE customer_num IS NOT NULL AND coalesce(length(lname), 0) <= 15
      AND coalesce(length(fname), 0) <= 15 AND coalesce(length(company), 0) <= 20
), firsts AS (
    SELECT customer_num, min(seq) AS first_seq FROM good GROUP BY customer_num
)
SELECT CAST(row_number() OVER (ORDER BY g.seq) AS BIGINT) AS idauditoria,
       CASE WHEN g.seq = fi.first_seq
                 AND g.customer_num NOT IN (SELECT customer_num FROM shoppers) THEN 'I'
            ELSE 'M' END AS operacion,
       g.customer_num, g.lname, g.fname, CAST(NULL AS VARCHAR) AS company, g.seq
FROM good g JOIN firsts fi ON fi.customer_num = g.customer_num
