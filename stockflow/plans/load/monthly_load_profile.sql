WITH state AS ({store_state}),
spans AS (
  SELECT ts AS since, lead(ts, 1, TIMESTAMP 'infinity') OVER (ORDER BY ts) AS until, volume
  FROM (SELECT ts, volume FROM state UNION ALL SELECT TIMESTAMP '-infinity', 0)
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS opens
  FROM state
),
pieces AS (
  SELECT opens::DATE AS month, volume, greatest(since, opens) AS ts,
         epoch_us(least(until, opens + INTERVAL 1 MONTH)) - epoch_us(ts) AS micros
  FROM months
  JOIN spans ON since < opens + INTERVAL 1 MONTH AND until > opens
),
ranked AS (
  SELECT *, sum(micros) OVER (PARTITION BY month ORDER BY volume) AS below,
         sum(micros) OVER (PARTITION BY month) AS whole
  FROM pieces
)
SELECT month, min(volume) AS min_volume, max(volume) AS max_volume,
       first(ts ORDER BY volume DESC, ts) AS peak_at,
       sum(volume::HUGEINT * micros) / sum(micros) AS mean_volume,
       min(volume) FILTER (below * 100 >= whole * 95) AS p95_volume
FROM ranked
GROUP BY month
