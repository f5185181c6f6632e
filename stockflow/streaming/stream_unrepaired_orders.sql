WITH contents AS (
  SELECT message_id, bool_and(g.goods_id IS NOT NULL) AS all_listed,
         bool_and(coalesce(entry.qty, 0) > 0) AS all_positive
  FROM (SELECT message_id, unnest(lines) AS entry FROM order_messages)
  LEFT JOIN goods g ON g.goods_id = entry.goods_id
  GROUP BY message_id
),
checked AS (
  SELECT *, arrived_at + INTERVAL 24 HOUR AS due_at,
         CASE WHEN order_id IS NULL OR ts IS NULL THEN 'bad_header'
              WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM persons)
                THEN 'unknown_client'
              WHEN all_listed IS NOT TRUE THEN 'unknown_goods'
              WHEN NOT all_positive THEN 'bad_qty' END AS reason
  FROM order_messages
  LEFT JOIN contents USING (message_id)
)
SELECT message_id, order_id, client_id, reason, due_at
FROM checked bad
ANTI JOIN (FROM checked WHERE reason IS NULL) repair
  ON repair.order_id = bad.order_id AND repair.arrived_at BETWEEN bad.arrived_at AND bad.due_at
WHERE reason IS NOT NULL AND due_at < (SELECT max(arrived_at) FROM order_messages)
