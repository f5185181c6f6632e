WITH levels AS (
  SELECT goods_id, arrived_at,
         (sum(sum(units_delta)) OVER (PARTITION BY goods_id ORDER BY arrived_at))::BIGINT AS units
  FROM ({movements})
  GROUP BY goods_id, arrived_at
)
SELECT goods_id, arrived_at, if(units < 0, 'raised', 'cleared') AS alert, units
FROM levels
WHERE units < 0 OR units >= 10
QUALIFY (units < 0) <> lag(units < 0, 1, false) OVER (PARTITION BY goods_id ORDER BY arrived_at)
