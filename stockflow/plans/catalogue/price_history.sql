WITH prices AS (
  SELECT goods_id, NULL::TIMESTAMP AS ts, unit_price FROM goods
  UNION ALL
  SELECT goods_id, ts, arg_max(unit_price, update_id)
  FROM goods_updates
  WHERE kind = 'set' AND goods_id IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY goods_id, ts
),
changes AS (
  SELECT *
  FROM prices
  QUALIFY unit_price
    IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY goods_id ORDER BY ts NULLS FIRST)
)
SELECT goods_id, (row_number() OVER item)::INTEGER AS version_no, unit_price, ts AS valid_from,
       lead(ts) OVER item AS valid_to
FROM changes
WINDOW item AS (PARTITION BY goods_id ORDER BY ts NULLS FIRST)
