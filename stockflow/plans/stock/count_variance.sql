WITH used AS (
  SELECT c.*, g.unit_price
  FROM stock_counts c
  JOIN goods g USING (goods_id)
  WHERE ts IS NOT NULL AND units >= 0
  QUALIFY row_number() OVER (PARTITION BY goods_id, ts ORDER BY count_id DESC) = 1
),
compared AS (
  SELECT c.count_id, c.goods_id, c.ts, c.unit_price, coalesce(h.units, 0) AS book_units,
         c.units - book_units AS variance_units
  FROM used c
  ASOF LEFT JOIN ({stock_history}) h ON c.goods_id = h.goods_id AND c.ts >= h.valid_from
)
SELECT count_id, goods_id, ts, book_units, variance_units,
       variance_units - lag(variance_units, 1, 0) OVER (PARTITION BY goods_id ORDER BY ts)
         AS drift_units,
       (drift_units * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS drift_value
FROM compared
