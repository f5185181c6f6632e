-- Every receipt and order line that moves stock. Other statements build on this one.
SELECT e.*, coalesce(g.unit_volume, 0) AS unit_volume, g.unit_price AS list_price, g.category,
       e.units_delta * coalesce(g.unit_volume, 0) AS volume_delta
FROM (
  SELECT 'receipt' AS kind, receipt_id AS ref_id, 0 AS line_no, goods_id, ts, qty,
         qty AS units_delta, unit_cost, arrived_at
  FROM (SELECT DISTINCT * FROM receipts)
  UNION ALL
  SELECT 'sale', order_id, line_no, goods_id, ts, qty, -qty, NULL, arrived_at FROM order_lines
) e
JOIN goods g USING (goods_id)
WHERE e.ts IS NOT NULL AND e.qty > 0
