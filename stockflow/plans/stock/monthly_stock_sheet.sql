WITH movements AS ({movements}),
months AS (
  SELECT goods_id, unnest(generate_series(
           date_trunc('month', min(ts)), (SELECT max(ts) FROM movements), INTERVAL 1 MONTH
         ))::DATE AS month
  FROM movements
  GROUP BY goods_id
)
SELECT o.goods_id, month, sum(if(ts < month, units_delta, 0))::BIGINT AS opening_units,
       sum(if(ts >= month AND kind = 'receipt', qty, 0))::BIGINT AS units_in,
       sum(if(ts >= month AND kind = 'sale', qty, 0))::BIGINT AS units_out,
       sum(units_delta)::BIGINT AS closing_units
FROM months o
JOIN movements m ON m.goods_id = o.goods_id AND ts < month + INTERVAL 1 MONTH
GROUP BY o.goods_id, month
