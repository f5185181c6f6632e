SELECT goods_id, sum(units_delta)::BIGINT AS units, sum(volume_delta)::BIGINT AS volume,
       count(*) AS n_movements, max(ts) FILTER (kind = 'receipt') AS last_received_at,
       max(ts) FILTER (kind = 'sale') AS last_sold_at
FROM ({movements})
GROUP BY goods_id
