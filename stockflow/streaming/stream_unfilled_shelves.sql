SELECT count_id, goods_id, ts, due_at
FROM (SELECT *, ts + INTERVAL 7 DAY AS due_at FROM stock_counts) c
ANTI JOIN (FROM receipts WHERE qty > 0) r
  ON r.goods_id = c.goods_id AND r.ts > c.ts AND r.ts <= due_at
  AND r.arrived_at <= due_at + INTERVAL 72 HOUR
WHERE units = 0 AND goods_id IS NOT NULL
  AND due_at + INTERVAL 72 HOUR < (SELECT max(arrived_at) FROM receipts)
