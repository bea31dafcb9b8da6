-- Price-history rows breaking declared rules or logging no change.
SELECT stock_historia_id, rule FROM (
    SELECT stock_historia_id, 'bad estado' AS rule FROM price_history WHERE estado NOT IN ('A', 'I')
    UNION ALL SELECT stock_historia_id, 'null old price' FROM price_history WHERE unit_price_old IS NULL
    UNION ALL SELECT stock_historia_id, 'null new price' FROM price_history WHERE unit_price_new IS NULL
    UNION ALL SELECT stock_historia_id, 'no change' FROM price_history WHERE unit_price_old = unit_price_new
)
