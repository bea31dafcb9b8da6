-- Versions of each customer's names and company: stored row, then each valid feed row.
WITH f AS (SELECT DISTINCT * FROM customer_feed),
good AS (
    SELECT * FROM f
    WHERE customer_num IS NOT NULL AND coalesce(length(lname), 0) <= 15
      AND coalesce(length(fname), 0) <= 15 AND coalesce(length(company), 0) <= 20
), fed AS (
    SELECT customer_num, lname, fname, company, seq AS from_seq,
           row_number() OVER (PARTITION BY customer_num ORDER BY seq)
           + CASE WHEN customer_num IN (SELECT customer_num FROM shoppers) THEN 1 ELSE 0 END AS version
    FROM good
), v AS (
    SELECT customer_num, 1 AS version, lname, fname, company, CAST(NULL AS BIGINT) AS from_seq FROM shoppers
    UNION ALL
    SELECT customer_num, version, lname, fname, company, from_seq FROM fed
)
SELECT customer_num, CAST(version AS INTEGER) AS version, lname, fname, company, from_seq,
       lead(from_seq) OVER (PARTITION BY customer_num ORDER BY version) AS to_seq,
       lead(version) OVER (PARTITION BY customer_num ORDER BY version) IS NULL AS is_current
FROM v
