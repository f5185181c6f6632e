WITH final AS ({corrected_order_lines}),
changes AS (
  SELECT ts, volume_delta FROM ({movements}) WHERE kind = 'receipt'
  UNION ALL
  SELECT ts, -qty * coalesce(unit_volume, 0) FROM final JOIN goods USING (goods_id) WHERE qty > 0
),
levels AS (SELECT ts, sum(sum(volume_delta)) OVER (ORDER BY ts) AS volume FROM changes GROUP BY ts),
totals AS (
  SELECT order_id, status, count(*) AS n_lines, sum(qty)::BIGINT AS units,
         sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS total, min(ts) AS ts
  FROM ({correction_verdicts})
  JOIN final USING (order_id)
  GROUP BY ALL
)
SELECT order_id, status, n_lines, units, total, coalesce(volume, 0)::BIGINT AS store_volume
FROM totals
ASOF LEFT JOIN levels ON totals.ts >= levels.ts
