WITH stretches AS ({unit_stretches}),
sales AS (SELECT * FROM stretches WHERE kind = 'sale'),
shared AS (
  SELECT s.ref_id AS order_id, s.line_no, r.ref_id AS receipt_id, s.goods_id,
         least(s.up_to, r.up_to) - greatest(s.up_to - s.qty, r.up_to - r.qty) AS units,
         (units * r.unit_cost::DECIMAL(28, 2))::DECIMAL(28, 2) AS cost
  FROM sales s
  JOIN stretches r
    ON r.kind = 'receipt' AND r.goods_id = s.goods_id
       AND r.up_to > s.up_to - s.qty AND s.up_to > r.up_to - r.qty
)
SELECT * FROM shared
UNION ALL
SELECT s.ref_id, s.line_no, NULL, s.goods_id, (s.qty - coalesce(sum(units), 0))::BIGINT, NULL
FROM sales s
LEFT JOIN shared ON shared.order_id = s.ref_id AND shared.line_no = s.line_no
GROUP BY s.ref_id, s.line_no, s.goods_id, s.qty
HAVING s.qty > coalesce(sum(units), 0)
