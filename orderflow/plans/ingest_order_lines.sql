-- Distinct order lines with positive quantity, a price and a known order; codes normalised.
SELECT item_num, order_num, stock_num, upper(trim(manu_code)) AS manu_code, quantity, unit_price,
       batch_id, loaded_at
FROM (SELECT DISTINCT * FROM order_lines) l
WHERE quantity IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL
  AND order_num IN (SELECT order_num FROM purchase_orders)
