WITH movements AS ({movements}),
items AS (
  SELECT goods_id, sum(units_delta)::BIGINT AS units, sum(volume_delta)::BIGINT AS volume,
         sum(units_delta * list_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS list_value,
         max(ts) FILTER (kind = 'sale') AS last_sold_at,
         ((SELECT max(ts)::DATE FROM movements) - coalesce(last_sold_at, min(ts))::DATE)::INTEGER
           AS idle_days
  FROM movements
  GROUP BY goods_id
)
SELECT * FROM items WHERE units > 0 AND idle_days >= 180
