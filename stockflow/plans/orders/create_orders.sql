SELECT order_id, client_id, ts, count(DISTINCT goods_id) AS n_lines, sum(qty)::BIGINT AS units,
       sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS total
FROM order_requests
JOIN ({validate_orders}) USING (order_id)
JOIN goods USING (goods_id)
WHERE reject_reason IS NULL AND order_id NOT IN (SELECT order_id FROM order_lines)
GROUP BY order_id, client_id, ts
