-- Manufacturers created by catalog inserts, named by the lowest-seq row, lead time 1.
SELECT manu_code, manu_name, 1 AS lead_time FROM (
    SELECT manu_code, manu_name, row_number() OVER (PARTITION BY manu_code ORDER BY seq) AS rn
    FROM catalog_inserts WHERE manu_code NOT IN (SELECT manu_code FROM manufacturers)
) WHERE rn = 1
