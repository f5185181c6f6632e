SELECT goods_id, ts AS valid_from, lead(ts) OVER item AS valid_to,
       (sum(sum(units_delta)) OVER item)::BIGINT AS units
FROM ({movements})
GROUP BY goods_id, ts
WINDOW item AS (PARTITION BY goods_id ORDER BY ts)
