WITH flagged AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY client_id ORDER BY ts) + INTERVAL 2 HOUR, true)
           AS opens
  FROM order_lines
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY ts) AS session FROM flagged
)
SELECT client_id, min(ts) AS started_at, max(ts) AS last_at, count(*) AS n_lines,
       sum(qty)::BIGINT AS units, sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount
FROM numbered
GROUP BY client_id, session
