-- Lines, insert statements, orders and units loaded per day.
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(count(DISTINCT order_num) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM order_lines GROUP BY 1
