-- View inserts of an unknown product type.
SELECT seq, stock_num, manu_code, description FROM catalog_inserts c
WHERE NOT EXISTS (SELECT 1 FROM product_types t WHERE t.stock_num = c.stock_num)
