WITH changes AS (
  SELECT category, ts::DATE AS moved_on, sum(units_delta) AS du, sum(volume_delta) AS dv
  FROM ({movements})
  GROUP BY ALL
)
SELECT day, category, sum(if(moved_on <= day, du, 0))::BIGINT AS units,
       sum(if(moved_on <= day, dv, 0))::BIGINT AS volume,
       sum(if(moved_on <= day, dv, 0)) / nullif(any_value(d.volume), 0) AS volume_share
FROM ({daily_load}) d, changes
GROUP BY day, category
