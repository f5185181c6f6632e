WITH contents AS (
  SELECT message_id, bool_and(g.goods_id IS NOT NULL) AS all_listed,
         bool_and(coalesce(entry.qty, 0) > 0) AS all_positive, count(DISTINCT g.goods_id) AS n_lines,
         sum(entry.qty)::BIGINT AS units,
         sum(entry.qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS total
  FROM (SELECT message_id, unnest(lines) AS entry FROM order_messages)
  LEFT JOIN goods g ON g.goods_id = entry.goods_id
  GROUP BY message_id
),
checked AS (
  SELECT *, CASE WHEN order_id IS NULL OR ts IS NULL THEN 'bad_header'
                 WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM persons)
                   THEN 'unknown_client'
                 WHEN all_listed IS NOT TRUE THEN 'unknown_goods'
                 WHEN NOT all_positive THEN 'bad_qty' ELSE 'booked' END AS verdict
  FROM order_messages
  LEFT JOIN contents USING (message_id)
),
judged AS (
  SELECT *, if(order_id IN (SELECT order_id FROM order_lines)
               OR message_id > min(message_id) FILTER (verdict = 'booked') OVER (PARTITION BY order_id),
               'repeat', verdict) AS status
  FROM checked
)
SELECT message_id, order_id, status, if(status = 'booked', n_lines, NULL) AS n_lines,
       if(status = 'booked', units, NULL) AS units, if(status = 'booked', total, NULL) AS total
FROM judged
