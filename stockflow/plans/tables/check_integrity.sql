SELECT 'receipt_id_repeated' AS rule_name, count(*) AS violations
FROM (SELECT 1 FROM receipts GROUP BY receipt_id HAVING count(*) > 1)
UNION ALL SELECT 'line_item_repeated', count(*)
FROM (SELECT 1 FROM order_lines GROUP BY order_id, goods_id HAVING count(*) > 1)
UNION ALL SELECT 'line_header_conflict', count(*)
FROM (SELECT 1 FROM order_lines GROUP BY order_id HAVING count(DISTINCT (client_id, ts)) > 1)
UNION ALL SELECT 'line_numbers_broken', count(DISTINCT order_id)
FROM (SELECT order_id FROM order_lines
      QUALIFY line_no <> row_number() OVER (PARTITION BY order_id ORDER BY line_no))
UNION ALL SELECT 'line_client_unknown', count(*) FROM order_lines ANTI JOIN persons USING (client_id)
UNION ALL SELECT 'request_client_unknown', count(*)
FROM order_requests ANTI JOIN persons USING (client_id)
UNION ALL SELECT 'line_goods_unknown', count(*) FROM order_lines ANTI JOIN goods USING (goods_id)
UNION ALL SELECT 'request_goods_unknown', count(*) FROM order_requests ANTI JOIN goods USING (goods_id)
UNION ALL SELECT 'receipt_goods_unknown', count(*) FROM receipts ANTI JOIN goods USING (goods_id)
UNION ALL SELECT 'line_qty_bad', count(*) FROM order_lines WHERE qty IS NULL OR qty < 1
UNION ALL SELECT 'request_qty_bad', count(*) FROM order_requests WHERE qty IS NULL OR qty < 1
UNION ALL SELECT 'receipt_qty_bad', count(*) FROM receipts WHERE qty IS NULL OR qty < 1
UNION ALL SELECT 'receipt_ts_missing', count(*) FROM receipts WHERE ts IS NULL
UNION ALL SELECT 'goods_volume_bad', count(*) FROM goods WHERE unit_volume IS NULL OR unit_volume < 1
UNION ALL SELECT 'line_before_registration', count(*)
FROM order_lines JOIN persons USING (client_id) WHERE ts < registered_at
