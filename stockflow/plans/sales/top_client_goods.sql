WITH sold AS (SELECT *, date_trunc('month', ts)::DATE AS month FROM order_lines WHERE qty > 0),
months AS (SELECT DISTINCT month FROM sold),
totals AS (
  SELECT a.month AS first_month, b.month AS last_month, client_id, goods_id, sum(qty)::BIGINT AS units
  FROM months a, months b, sold
  WHERE sold.month BETWEEN a.month AND b.month
  GROUP BY ALL
)
SELECT first_month, last_month,
       (row_number() OVER (PARTITION BY first_month, last_month
                           ORDER BY units DESC, client_id, goods_id))::INTEGER AS pair_rank,
       client_id, goods_id, units
FROM totals
QUALIFY pair_rank <= 20
