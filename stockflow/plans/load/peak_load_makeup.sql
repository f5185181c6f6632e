WITH peak AS (SELECT ts AS peak_at FROM ({store_state}) ORDER BY volume DESC, ts LIMIT 1),
stocked AS (
  SELECT goods_id, peak_at, sum(units_delta)::BIGINT AS units, sum(volume_delta)::BIGINT AS volume
  FROM ({movements})
  JOIN peak ON ts <= peak_at
  GROUP BY ALL
  HAVING sum(units_delta) > 0
)
SELECT *, row_number() OVER ranking AS volume_rank,
       sum(volume) OVER ranking / nullif(sum(volume) OVER (), 0) AS cumulative_share
FROM stocked
WINDOW ranking AS (ORDER BY volume DESC, goods_id)
