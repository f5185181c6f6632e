WITH buyers AS (
  SELECT client_id, count(DISTINCT order_id) AS n_orders,
         sum(qty * unit_price::DECIMAL(28, 2)) AS spend,
         (SELECT max(ts)::DATE FROM order_lines) - max(ts)::DATE AS recency_days
  FROM order_lines
  SEMI JOIN persons USING (client_id)
  GROUP BY client_id
),
scored AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r,
         1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS f,
         1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS s
  FROM buyers
)
SELECT client_id, coalesce(n_orders, 0) AS n_orders, coalesce(spend, 0)::DECIMAL(28, 2) AS spend,
       recency_days::INTEGER AS recency_days, r::INTEGER AS recency_score,
       f::INTEGER AS frequency_score, s::INTEGER AS spend_score
FROM persons
LEFT JOIN scored USING (client_id)
