WITH prices AS (
  SELECT goods_id, ts, last(unit_price ORDER BY order_id, line_no) AS unit_price
  FROM order_lines
  SEMI JOIN goods USING (goods_id)
  WHERE qty > 0
  GROUP BY ALL
),
changes AS (
  FROM prices
  QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY goods_id ORDER BY ts)
),
spells AS (
  SELECT goods_id, ts AS valid_from,
         coalesce(lead(ts) OVER (PARTITION BY goods_id ORDER BY ts), last_ts) AS valid_to, unit_price
  FROM changes, (SELECT max(ts) AS last_ts FROM ({movements}))
)
SELECT s.*, count(started_at) AS n_stockouts,
       coalesce(sum(epoch_us(least(valid_to, ended_at)) - epoch_us(greatest(valid_from, started_at)))
                FILTER (started_at IS NOT NULL), 0) / 3600e6 AS hours_out
FROM spells s
LEFT JOIN ({stockout_episodes}) o
  ON o.goods_id = s.goods_id AND started_at < valid_to AND coalesce(ended_at, 'infinity') > valid_from
WHERE valid_from < valid_to
GROUP BY ALL
