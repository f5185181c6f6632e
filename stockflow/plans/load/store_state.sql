SELECT ts, sum(units_delta)::BIGINT AS units_delta, sum(volume_delta)::BIGINT AS volume_delta,
       (sum(sum(units_delta)) OVER (ORDER BY ts))::BIGINT AS units,
       (sum(sum(volume_delta)) OVER (ORDER BY ts))::BIGINT AS volume
FROM ({movements})
GROUP BY ts
