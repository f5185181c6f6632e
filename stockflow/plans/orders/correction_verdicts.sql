WITH asked AS (
  SELECT order_id, goods_id, sum(qty) AS qty,
         bool_and(coalesce(qty > 0 AND goods_id IN (SELECT goods_id FROM goods), false)) AS is_sound
  FROM order_requests
  GROUP BY ALL
),
booked AS (SELECT order_id, goods_id, sum(qty) AS qty FROM order_lines GROUP BY ALL)
SELECT order_id, CASE WHEN NOT is_sound THEN 'rejected' WHEN a.items = b.items THEN 'unchanged'
                      ELSE 'corrected' END AS status
FROM (SELECT order_id, bool_and(is_sound) AS is_sound,
             list([goods_id, qty] ORDER BY goods_id) AS items FROM asked GROUP BY ALL) a
JOIN (SELECT order_id, list([goods_id, qty] ORDER BY goods_id) AS items FROM booked GROUP BY ALL) b
USING (order_id)
