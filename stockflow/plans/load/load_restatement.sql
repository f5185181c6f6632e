WITH changes AS (
  SELECT ts::DATE AS moved_on, arrived_at::DATE AS arrived_on, sum(volume_delta) AS dv,
         count(*) AS n, max(arrived_at) AS arrived_at
  FROM ({movements})
  GROUP BY 1, 2
)
SELECT day, sum(if(arrived_on <= day, dv, 0))::BIGINT AS known_volume,
       sum(dv)::BIGINT AS final_volume, sum(if(arrived_on > day, n, 0))::BIGINT AS n_pending,
       max(arrived_at) AS settled_at
FROM ({daily_load})
JOIN changes ON moved_on <= day
GROUP BY day
