WITH movements AS ({movements}),
years AS (
  SELECT goods_id, unit_volume, unnest(generate_series(
           date_trunc('year', min(ts)), (SELECT max(ts) FROM movements), INTERVAL 1 YEAR
         )) AS opens
  FROM movements
  GROUP BY goods_id, unit_volume
),
held AS (
  SELECT y.goods_id, unit_volume, year(opens)::INTEGER AS year,
         date_diff('day', opens, opens + INTERVAL 1 YEAR) AS n_days,
         sum(greatest(units, 0)::HUGEINT * (
           epoch_us(least(valid_to, opens + INTERVAL 1 YEAR)) - epoch_us(greatest(valid_from, opens))
         )) AS area
  FROM years y
  JOIN ({stock_history}) h
    ON h.goods_id = y.goods_id AND valid_from < opens + INTERVAL 1 YEAR
       AND coalesce(valid_to, TIMESTAMP 'infinity') > opens
  GROUP BY ALL
),
sold AS (
  SELECT goods_id, year(ts) AS year, sum(qty) AS qty FROM movements WHERE kind = 'sale' GROUP BY 1, 2
)
SELECT goods_id, held.year, coalesce(qty, 0)::BIGINT AS units_sold,
       area / (n_days * 86400000000) AS mean_units,
       mean_units * unit_volume * n_days AS volume_days,
       units_sold / nullif(mean_units, 0) AS turns
FROM held
LEFT JOIN sold USING (goods_id, year)
