SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY goods_id))::INTEGER AS line_no,
       goods_id, sum(qty)::BIGINT AS qty, unit_price,
       sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount
FROM order_requests
JOIN goods USING (goods_id)
WHERE order_id IS NOT NULL AND qty > 0
GROUP BY order_id, goods_id, unit_price
