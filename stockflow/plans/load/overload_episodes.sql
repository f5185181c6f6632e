WITH flagged AS (
  SELECT ts, volume, lead(ts) OVER (ORDER BY ts) AS next_ts,
         volume > (SELECT coalesce(sum(capacity), 0) FROM storage_bays WHERE closed_on IS NULL)
           AS is_over
  FROM ({store_state})
),
runs AS (SELECT *, count(*) FILTER (NOT is_over) OVER (ORDER BY ts) AS run FROM flagged)
SELECT min(ts) AS started_at, last(next_ts ORDER BY ts) AS ended_at, count(*) AS n_instants,
       max(volume) AS peak_volume, first(ts ORDER BY volume DESC, ts) AS peak_at
FROM runs
WHERE is_over
GROUP BY run
