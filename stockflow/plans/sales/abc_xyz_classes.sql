WITH monthly AS (
  SELECT goods_id, date_trunc('month', ts) AS month, sum(qty) AS units,
         sum(qty * unit_price::DECIMAL(28, 2)) AS amount
  FROM order_lines
  SEMI JOIN goods USING (goods_id)
  WHERE qty > 0
  GROUP BY ALL
),
items AS (
  SELECT goods_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
         sum(units) * sum(units) AS total_squared,
         sum(units * units) * (SELECT date_diff('month', min(month), max(month)) + 1 FROM monthly)
           - total_squared AS spread
  FROM goods
  LEFT JOIN monthly USING (goods_id)
  GROUP BY goods_id
),
ranked AS (
  SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, goods_id) - revenue AS ahead,
         sum(revenue) OVER () AS total
  FROM items
)
SELECT goods_id, revenue,
       CASE WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc,
       sqrt(spread / total_squared) AS variation,
       CASE WHEN spread * 4 <= total_squared THEN 'X' WHEN spread <= total_squared THEN 'Y'
            WHEN spread IS NOT NULL THEN 'Z' END AS xyz
FROM ranked
