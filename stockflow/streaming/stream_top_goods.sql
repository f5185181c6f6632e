WITH firsts AS (
  SELECT *
  FROM order_messages
  WHERE order_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY message_id = min(message_id) OVER (PARTITION BY order_id)
),
entries AS (SELECT message_id, ts::DATE AS day, unnest(lines) AS entry FROM firsts),
totals AS (
  SELECT first_day, entry.goods_id, sum(entry.qty)::BIGINT AS units,
         count(DISTINCT message_id) AS n_orders
  FROM (SELECT *, day - unnest(range(7))::INTEGER AS first_day FROM entries)
  WHERE entry.goods_id IS NOT NULL AND entry.qty > 0
  GROUP BY 1, 2
)
SELECT first_day,
       (row_number() OVER (PARTITION BY first_day ORDER BY units DESC, goods_id))::INTEGER
         AS goods_rank,
       goods_id, units, n_orders
FROM totals
QUALIFY goods_rank <= 10
