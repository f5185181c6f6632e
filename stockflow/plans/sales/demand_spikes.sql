WITH daily AS (
  SELECT goods_id, ts::DATE AS day, sum(qty) AS units FROM order_lines WHERE qty > 0 GROUP BY ALL
),
compared AS (
  SELECT d.goods_id, d.day, d.units, count(*) AS active_days, sum(b.units) AS total,
         sum(b.units * b.units) AS squares, 28 * d.units - total AS excess
  FROM daily d
  JOIN daily b ON b.goods_id = d.goods_id AND b.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY d.goods_id, d.day, d.units
)
SELECT goods_id, day, units::BIGINT AS units, active_days::INTEGER AS active_days,
       total / 28 AS baseline_mean
FROM compared
WHERE active_days >= 7 AND excess > 0 AND excess * excess > 16 * (28 * squares - total * total)
