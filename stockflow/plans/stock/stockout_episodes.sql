WITH runs AS (
  SELECT *, count(*) FILTER (units > 0) OVER (PARTITION BY goods_id ORDER BY valid_from) AS run
  FROM ({stock_history})
),
sold AS (
  SELECT goods_id, ts AS valid_from, sum(if(kind = 'sale', qty, 0)) AS qty
  FROM ({movements})
  GROUP BY 1, 2
)
SELECT goods_id, min(valid_from) AS started_at, last(valid_to ORDER BY valid_from) AS ended_at,
       min(units) AS lowest_units, sum(qty)::BIGINT AS units_ordered
FROM runs
JOIN sold USING (goods_id, valid_from)
WHERE units <= 0
GROUP BY goods_id, run
