WITH state AS ({store_state}),
days AS (
  SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM state
)
SELECT day, units, volume FROM days ASOF JOIN state ON day + INTERVAL 1 DAY > ts
