WITH RECURSIVE levels AS MATERIALIZED (
  SELECT *, sum(units_delta) OVER (PARTITION BY goods_id ORDER BY ts, kind, ref_id, line_no) AS level
  FROM ({movements})
),
steps AS MATERIALIZED (
  SELECT ref_id, goods_id, qty, unit_cost::DOUBLE AS cost,
         greatest(level - qty, 0)::BIGINT AS units_before,
         row_number() OVER (PARTITION BY goods_id ORDER BY ts, ref_id) AS step
  FROM levels
  WHERE kind = 'receipt'
),
averages AS (
  SELECT goods_id, step, cost AS average_cost FROM steps WHERE step = 1
  UNION ALL
  SELECT s.goods_id, s.step,
         coalesce((units_before * average_cost + qty * cost) / (units_before + qty), cost, average_cost)
  FROM averages a
  JOIN steps s ON s.goods_id = a.goods_id AND s.step = a.step + 1
)
SELECT ref_id AS receipt_id, goods_id, units_before, average_cost
FROM steps
JOIN averages USING (goods_id, step)
