WITH register AS ({add_clients}),
loaded AS (SELECT * FROM ({load_deliveries}) WHERE status = 'loaded'),
booked AS (WITH persons AS (SELECT * FROM register) SELECT * FROM ({create_orders})),
changes AS (
  SELECT ts::DATE AS moved_on, sum(delta) AS du, sum(delta * coalesce(unit_volume, 0)) AS dv
  FROM (
    SELECT ts, goods_id, units_delta AS delta FROM ({movements})
    UNION ALL
    SELECT ts, goods_id, qty FROM loaded
    UNION ALL
    SELECT ts, goods_id, -qty FROM order_requests SEMI JOIN booked USING (order_id)
  )
  JOIN goods USING (goods_id)
  GROUP BY 1
),
events AS (
  SELECT registered_at AS ts, 'client' AS what, 0 AS total FROM register WHERE request_id IS NOT NULL
  UNION ALL
  SELECT ts, 'receipt', 0 FROM loaded
  UNION ALL
  SELECT ts, 'order', total FROM booked
),
days AS (
  SELECT ts::DATE AS day, count(*) FILTER (what = 'client') AS new_clients,
         count(*) FILTER (what = 'receipt') AS new_receipts,
         count(*) FILTER (what = 'order') AS new_orders, sum(total)::DECIMAL(28, 2) AS revenue
  FROM events
  WHERE ts IS NOT NULL
  GROUP BY 1
)
SELECT *, (SELECT coalesce(sum(du), 0) FROM changes WHERE moved_on <= day)::BIGINT AS units,
       (SELECT coalesce(sum(dv), 0) FROM changes WHERE moved_on <= day)::BIGINT AS volume
FROM days
