WITH days AS (SELECT DATE '2024-01-01' + unnest(range(366))::INTEGER AS day),
sales AS (
  SELECT ts::DATE AS day, sum(qty * unit_price::DECIMAL(28, 2)) AS amount FROM order_lines GROUP BY 1
)
SELECT day, coalesce(s.volume, 0) AS volume,
       coalesce(s.volume, 0)
         / (SELECT nullif(sum(capacity), 0) FROM storage_bays WHERE closed_on IS NULL) AS load_ratio,
       coalesce(amount, 0)::DECIMAL(28, 2) AS revenue
FROM days
ASOF LEFT JOIN ({store_state}) s ON day + INTERVAL 1 DAY > ts
LEFT JOIN sales USING (day)
