-- Next products table: stored rows plus one row per catalog-view insert.
SELECT stock_num, manu_code, unit_price, unit_code, status, CAST(NULL AS BIGINT) AS seq FROM products
UNION ALL
SELECT stock_num, manu_code, unit_price, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), seq FROM catalog_inserts
