WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS month
  FROM order_lines
),
spent AS (
  SELECT client_id, date_trunc('month', ts) AS month, sum(qty * unit_price::DECIMAL(28, 2)) AS amount
  FROM order_lines
  GROUP BY ALL
),
members AS (SELECT client_id, date_trunc('month', registered_at)::DATE AS cohort_month FROM persons)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS cohort_size, count(amount) AS n_buyers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(amount) / count(*) AS buyer_share
FROM members
JOIN months ON month >= cohort_month
LEFT JOIN spent USING (client_id, month)
GROUP BY 1, 2
