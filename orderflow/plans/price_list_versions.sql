-- Price lists of every repricing run, by the units sold up to the run.
WITH taken AS (
    SELECT r.run_id, r.run_at, r.pct, p.stock_num, p.manu_code, p.unit_price, p.unit_code
    FROM repricing_runs r JOIN products p ON p.manu_code BETWEEN r.manu_from AND r.manu_to
), sold AS (
    SELECT t.run_id, t.stock_num, t.manu_code, sum(l.quantity) AS units
    FROM taken t JOIN order_lines l ON l.stock_num = t.stock_num AND upper(trim(l.manu_code)) = t.manu_code AND l.loaded_at <= t.run_at
    GROUP BY ALL
), priced AS (
    SELECT t.*, CASE WHEN s.units >= 500 THEN 'high' ELSE 'low' END AS list,
           round(CASE WHEN s.units >= 500 THEN t.unit_price * (1 + t.pct * 0.80) ELSE t.unit_price * (1 + t.pct) END, 2) AS new_price
    FROM taken t LEFT JOIN sold s ON s.run_id = t.run_id AND s.stock_num = t.stock_num AND s.manu_code = t.manu_code
)
SELECT run_id, run_at, pct, list, stock_num, manu_code, CAST(new_price AS DECIMAL(6, 2)) AS unit_price, unit_code
FROM priced p
WHERE NOT EXISTS (
    SELECT 1 FROM priced q WHERE q.run_id = p.run_id AND q.manu_code = p.manu_code AND abs(q.new_price) > 9999.99)
