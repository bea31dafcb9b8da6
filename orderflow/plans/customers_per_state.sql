-- Customers per normalised state, marking the most populous non-NULL state.
WITH s AS (
    SELECT nullif(upper(trim(state)), '') AS state FROM shoppers
), c AS (
    SELECT state, count(*) AS customers FROM s GROUP BY state
), top AS (
    SELECT state FROM c WHERE state IS NOT NULL ORDER BY customers DESC, state LIMIT 1
)
SELECT c.state, CAST(c.customers AS BIGINT) AS customers,
       coalesce(c.state = (SELECT state FROM top), false) AS is_top
FROM c
