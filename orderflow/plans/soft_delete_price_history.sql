-- Price history with every requested id marked inactive.
SELECT stock_historia_id, stock_num, manu_code, fechahora, usuario, unit_price_old, unit_price_new,
       CASE WHEN stock_historia_id IN (SELECT stock_historia_id FROM history_deletes) THEN 'I'
            ELSE estado END AS estado
FROM price_history
