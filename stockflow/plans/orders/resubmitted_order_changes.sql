WITH booked AS (
  SELECT order_id, goods_id, sum(qty)::BIGINT AS booked_qty
  FROM order_lines
  SEMI JOIN order_requests USING (order_id)
  GROUP BY ALL
),
requested AS (
  SELECT order_id, goods_id, sum(coalesce(qty, 0))::BIGINT AS requested_qty
  FROM order_requests
  SEMI JOIN order_lines USING (order_id)
  WHERE goods_id IS NOT NULL
  GROUP BY ALL
)
SELECT order_id, goods_id, booked_qty, requested_qty,
       CASE WHEN booked_qty IS NULL THEN 'added' WHEN requested_qty IS NULL THEN 'dropped'
            ELSE 'changed' END AS difference
FROM booked
FULL JOIN requested USING (order_id, goods_id)
WHERE booked_qty IS DISTINCT FROM requested_qty
