-- The exact counts that approx_buyer_overlap estimates.
WITH buyers AS (
  SELECT date_trunc('quarter', ts)::DATE AS quarter, category, list(DISTINCT client_id) AS clients
  FROM order_lines
  LEFT JOIN goods USING (goods_id)
  GROUP BY ALL
)
SELECT a.quarter, a.category AS from_category, b.category AS to_category,
       len(list_intersect(a.clients, b.clients)) AS n_shared, len(a.clients) - n_shared AS n_lost
FROM buyers a
JOIN buyers b ON b.quarter = a.quarter + INTERVAL 3 MONTH
