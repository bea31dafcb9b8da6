-- Lines loaded more than 30 days after their order date.
SELECT l.batch_id, l.order_num, l.item_num, o.order_date, l.loaded_at,
       CAST(date_diff('day', o.order_date, CAST(l.loaded_at AS DATE)) AS INTEGER) AS days_late
FROM order_lines l JOIN purchase_orders o ON o.order_num = l.order_num
WHERE o.order_date IS NOT NULL
  AND date_diff('day', o.order_date, CAST(l.loaded_at AS DATE)) > 30
