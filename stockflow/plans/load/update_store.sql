WITH first_state AS (
  SELECT ts, sum(units_delta) AS units_delta, sum(volume_delta) AS volume_delta,
         sum(sum(units_delta)) OVER (ORDER BY ts) AS units,
         sum(sum(volume_delta)) OVER (ORDER BY ts) AS volume
  FROM ({movements})
  WHERE arrived_at < TIMESTAMP '2024-10-01'
  GROUP BY ts
)
SELECT s.*,
       CASE WHEN f.ts IS NULL THEN 'new'
            WHEN s.units_delta = f.units_delta AND s.volume_delta = f.volume_delta
                 AND s.units = f.units AND s.volume = f.volume THEN 'same'
            ELSE 'revised' END AS status
FROM ({store_state}) s
LEFT JOIN first_state f ON f.ts = s.ts
