-- Units and orders of a product in the 30 days before and after each active price change.
WITH dated AS (
    SELECT l.stock_num, upper(trim(l.manu_code)) AS manu_code, l.quantity, l.order_num, o.order_date
    FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
), changes AS (
    SELECT *, CAST(fechahora AS DATE) AS d FROM price_history WHERE estado = 'A'
)
SELECT h.stock_historia_id, h.stock_num, h.manu_code, h.fechahora, h.unit_price_old, h.unit_price_new,
       CAST(coalesce(sum(l.quantity) FILTER (l.order_date < h.d), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(l.quantity) FILTER (l.order_date >= h.d), 0) AS BIGINT) AS units_after,
       count(DISTINCT l.order_num) FILTER (l.order_date < h.d) AS orders_before,
       count(DISTINCT l.order_num) FILTER (l.order_date >= h.d) AS orders_after
FROM changes h LEFT JOIN dated l ON l.stock_num = h.stock_num AND l.manu_code = h.manu_code
    AND l.order_date BETWEEN h.d - 30 AND h.d + 29
GROUP BY ALL
