WITH lines AS (
  SELECT order_id, goods_id, sum(qty)::BIGINT AS qty, min(ts) AS ts
  FROM order_requests
  WHERE order_id IS NOT NULL AND goods_id IS NOT NULL AND ts IS NOT NULL AND qty > 0
  GROUP BY order_id, goods_id
),
stock AS (
  SELECT goods_id, last(units ORDER BY ts, count_id) AS units
  FROM stock_counts
  WHERE ts IS NOT NULL AND units >= 0
  GROUP BY goods_id
)
SELECT order_id, goods_id, qty,
       least(qty, greatest(0, coalesce(units, 0) + qty - sum(qty) OVER queue))::BIGINT AS filled
FROM lines
LEFT JOIN stock USING (goods_id)
WINDOW queue AS (PARTITION BY goods_id ORDER BY ts, order_id)
