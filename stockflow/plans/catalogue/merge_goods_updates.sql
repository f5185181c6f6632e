WITH events AS (
  SELECT goods_id, NULL::TIMESTAMP AS ts, NULL::BIGINT AS update_id, 'set' AS kind,
         name, category, unit_volume, unit_price
  FROM goods
  UNION
  SELECT goods_id, ts, update_id, kind, name, category, unit_volume, unit_price
  FROM goods_updates
  WHERE goods_id IS NOT NULL AND ts IS NOT NULL AND kind IN ('set', 'delete')
),
surviving AS (
  SELECT *, row_number() OVER backwards AS age
  FROM events
  WINDOW backwards AS (PARTITION BY goods_id ORDER BY ts DESC NULLS LAST, update_id DESC)
  QUALIFY count(*) FILTER (kind = 'delete') OVER backwards = 0
)
SELECT goods_id, any_value(name ORDER BY age) AS name, any_value(category ORDER BY age) AS category,
       any_value(unit_volume ORDER BY age) AS unit_volume,
       any_value(unit_price ORDER BY age) AS unit_price, max(ts) AS updated_at
FROM surviving
GROUP BY goods_id
