WITH contents AS (
  SELECT order_id, string_agg(goods_id || 'x' || qty, ',' ORDER BY goods_id) AS contents
  FROM (SELECT order_id, goods_id, sum(qty) AS qty FROM order_lines GROUP BY 1, 2)
  GROUP BY order_id
),
headers AS (
  SELECT order_id, arg_min(client_id, line_no) AS client_id, arg_min(ts, line_no) AS ts,
         sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS total
  FROM order_lines
  GROUP BY order_id
),
flagged AS (
  SELECT *, coalesce(ts <= lag(ts) OVER alike + INTERVAL 10 MINUTE, false) AS is_double
  FROM headers
  JOIN contents USING (order_id)
  WINDOW alike AS (PARTITION BY client_id, contents ORDER BY ts, order_id)
)
SELECT order_id,
       last_value(if(is_double, NULL, order_id) IGNORE NULLS)
         OVER (PARTITION BY client_id, contents ORDER BY ts, order_id) AS original_id,
       client_id, ts, total
FROM flagged
QUALIFY is_double
