WITH events AS (
  SELECT *, 'open' AS kind FROM goods
  UNION BY NAME
  FROM goods_updates WHERE goods_id IS NOT NULL AND ts IS NOT NULL AND kind IN ('set', 'delete')
),
fields AS (
  SELECT *, unnest(['name', 'category', 'unit_volume', 'unit_price']) AS field,
         unnest([name, category, unit_volume::VARCHAR, unit_price::VARCHAR]) AS value
  FROM events
)
SELECT update_id, field, goods_id, ts, lag(new_value) OVER in_turn AS old_value, new_value,
       if(ts >= '2025-04-01', arrived_at, NULL) AS arrived_at
FROM (SELECT *, if(kind = 'delete', NULL, value) AS new_value FROM fields)
WHERE kind != 'set' OR value IS NOT NULL
WINDOW in_turn AS (PARTITION BY goods_id, field ORDER BY ts NULLS FIRST, update_id)
QUALIFY kind != 'open' AND old_value IS DISTINCT FROM new_value
