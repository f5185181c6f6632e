SELECT order_id, count(*) AS n_rows,
       CASE WHEN order_id IS NULL OR bool_or(r.ts IS NULL) OR count(DISTINCT (r.ts, r.client_id)) > 1
              THEN 'bad_header'
            WHEN bool_or(p.client_id IS NULL) THEN 'unknown_client'
            WHEN bool_or(g.goods_id IS NULL) THEN 'unknown_goods'
            WHEN bool_or(qty IS NULL OR qty < 1) THEN 'bad_qty' END AS reject_reason
FROM order_requests r
LEFT JOIN persons p ON p.client_id = r.client_id
LEFT JOIN goods g ON g.goods_id = r.goods_id
GROUP BY order_id
