-- Delete requests naming no existing price-history row.
SELECT stock_historia_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT stmt_id) AS BIGINT) AS statements, min(requested_at) AS first_requested
FROM history_deletes d
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.stock_historia_id = d.stock_historia_id)
GROUP BY stock_historia_id
