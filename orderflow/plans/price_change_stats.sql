-- Active price changes per manufacturer and year: count, direction, mean relative size.
SELECT manu_code, CAST(year(fechahora) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE unit_price_new > unit_price_old) AS BIGINT) AS increases,
       CAST(count(*) FILTER (WHERE unit_price_new < unit_price_old) AS BIGINT) AS decreases,
       avg(CASE WHEN unit_price_old > 0 AND unit_price_new IS NOT NULL
                THEN CAST(unit_price_new - unit_price_old AS DOUBLE) / CAST(unit_price_old AS DOUBLE) END) AS mean_pct
FROM price_history WHERE estado = 'A'
GROUP BY 1, 2
