WITH levels AS (
  SELECT day, h.units, coalesce(g.unit_volume, 0) AS unit_volume
  FROM ({daily_load})
  JOIN ({stock_history}) h
    ON valid_from::DATE <= day AND day < coalesce(valid_to::DATE, DATE 'infinity')
  JOIN goods g USING (goods_id)
)
SELECT day, count(*) FILTER (units > 0) AS n_stocked, sum(greatest(units, 0))::BIGINT AS units,
       sum(greatest(units, 0) * unit_volume)::BIGINT AS volume,
       count(*) FILTER (units < 0) AS n_short, sum(greatest(-units, 0))::BIGINT AS backlog_units
FROM levels
GROUP BY day
