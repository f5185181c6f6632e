SELECT order_id, count(*) AS n_rows, count(*) FILTER (h.unit_price <> g.unit_price) AS n_repriced,
       sum(qty * g.unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS catalogue_total,
       sum(qty * h.unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS as_of_total
FROM order_requests r
JOIN goods g USING (goods_id)
JOIN ({price_history}) h
  ON h.goods_id = r.goods_id AND ts >= coalesce(valid_from, TIMESTAMP '-infinity')
     AND ts < coalesce(valid_to, TIMESTAMP 'infinity')
WHERE order_id IS NOT NULL AND qty > 0
GROUP BY order_id
