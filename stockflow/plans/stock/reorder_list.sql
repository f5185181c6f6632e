WITH movements AS ({movements}),
item_days AS (
  SELECT goods_id, sum(units_delta)::BIGINT AS units,
         (SELECT max(ts)::DATE FROM movements) - unnest(range(91))::INTEGER AS day
  FROM movements
  GROUP BY goods_id
),
sold AS (
  SELECT goods_id, ts::DATE AS day, sum(qty) AS qty FROM movements WHERE kind = 'sale' GROUP BY 1, 2
),
points AS (
  SELECT goods_id, units, avg(coalesce(qty, 0)) AS mean_daily,
         14 * mean_daily + 1.65 * stddev_samp(coalesce(qty, 0)) * sqrt(14) AS reorder_point
  FROM item_days
  LEFT JOIN sold USING (goods_id, day)
  GROUP BY goods_id, units
)
SELECT *, greatest(units, 0) / mean_daily AS days_of_cover
FROM points
WHERE mean_daily > 0 AND units < reorder_point
