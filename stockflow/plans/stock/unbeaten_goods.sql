WITH moved AS (
  SELECT goods_id, ts::DATE AS day, sum(units_delta) AS net FROM ({movements}) GROUP BY ALL
),
calendar AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM moved
),
closing AS (
  SELECT goods_id, sum(net) OVER (PARTITION BY goods_id ORDER BY day) AS level
  FROM (SELECT goods_id, day FROM goods, calendar)
  LEFT JOIN moved USING (goods_id, day)
),
held AS (SELECT goods_id, sum(level) AS unit_days FROM closing WHERE level > 0 GROUP BY ALL),
sales AS (
  SELECT goods_id, sum(qty) AS sold, sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS revenue
  FROM order_lines
  WHERE qty > 0
  GROUP BY ALL
),
entrants AS (
  SELECT goods_id, revenue, sold, unit_days, (unit_days * unit_volume)::BIGINT AS volume_days
  FROM goods JOIN held USING (goods_id) JOIN sales USING (goods_id)
  WHERE unit_volume > 0
)
SELECT goods_id, revenue, sold / unit_days AS daily_turns, volume_days
FROM entrants a
ANTI JOIN entrants b
  ON b.revenue >= a.revenue AND b.sold * a.unit_days >= a.sold * b.unit_days
  AND b.volume_days <= a.volume_days
  AND (b.revenue > a.revenue OR b.sold * a.unit_days > a.sold * b.unit_days
       OR b.volume_days < a.volume_days)
