WITH sales AS (
  SELECT l.*, date_trunc('month', ts)::DATE AS month, category
  FROM order_lines l
  LEFT JOIN goods USING (goods_id)
)
SELECT ['month_category', 'month', 'category', 'total'][grouping(month, category) + 1] AS grain,
       month, category, count(DISTINCT order_id) AS n_orders, count(DISTINCT client_id) AS n_clients,
       sum(qty)::BIGINT AS units, sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY CUBE (month, category)
HAVING count(*) > 0
