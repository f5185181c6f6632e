WITH corrected AS (SELECT order_id FROM ({correction_verdicts}) WHERE status = 'corrected'),
asked AS (
  SELECT order_id, goods_id, sum(qty)::BIGINT AS qty, max(arrived_at) AS arrived_at
  FROM order_requests
  SEMI JOIN corrected USING (order_id)
  GROUP BY ALL
),
headers AS (
  SELECT order_id, arg_min(client_id, line_no) AS client_id, arg_min(ts, line_no) AS ts
  FROM order_lines
  GROUP BY ALL
),
prices AS (
  SELECT order_id, goods_id, arg_min(unit_price, line_no) AS price FROM order_lines GROUP BY ALL
)
SELECT * FROM order_lines ANTI JOIN corrected USING (order_id)
UNION ALL
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY goods_id))::INTEGER, client_id,
       ts, goods_id, qty, coalesce(price, unit_price), max(arrived_at) OVER (PARTITION BY order_id)
FROM asked
JOIN headers USING (order_id)
JOIN goods USING (goods_id)
LEFT JOIN prices USING (order_id, goods_id)
