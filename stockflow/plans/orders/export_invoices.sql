WITH orders AS (
  SELECT order_id, arg_min(ts, line_no) AS ts, arg_min(client_id, line_no) AS client_id,
         list(g.name ORDER BY line_no) AS goods_names,
         sum(qty::DECIMAL(20, 0) * l.unit_price)::DECIMAL(28, 2) AS total
  FROM order_lines l LEFT JOIN goods g USING (goods_id)
  GROUP BY order_id
)
SELECT order_id, year(ts)::INTEGER AS year,
       row_number() OVER (PARTITION BY year(ts) ORDER BY ts, order_id) AS invoice_no,
       ts, client_id, name AS client_name, goods_names, total
FROM orders LEFT JOIN persons USING (client_id)
