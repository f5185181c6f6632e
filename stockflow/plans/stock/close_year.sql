SELECT goods_id,
       coalesce(sum(units_delta) FILTER (closed), 0)::BIGINT AS opening_units,
       coalesce(sum(units_delta) FILTER (closed AND arrived_at >= '2024-01-08'), 0)::BIGINT
         AS late_units,
       count(*) FILTER (closed) AS n_archived,
       count(*) FILTER (NOT closed) AS n_live,
       sum(units_delta)::BIGINT AS units
FROM (SELECT *, ts < '2024-01-01' AS closed FROM ({movements}))
GROUP BY goods_id
