-- Monthly retention by cohort of first order month.
WITH active AS (
    SELECT DISTINCT customer_num, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM purchase_orders WHERE customer_num IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_num, min(month) AS cohort FROM active GROUP BY customer_num
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
), grid AS (
    SELECT c.cohort,
           CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS INTEGER) AS months_since,
           count(*) AS active
    FROM active a JOIN cohorts c ON c.customer_num = a.customer_num
    GROUP BY 1, 2
)
SELECT g.cohort, g.months_since, CAST(g.active AS BIGINT) AS active,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(g.active AS DOUBLE) / s.cohort_size AS retention
FROM grid g JOIN sizes s ON s.cohort = g.cohort
