WITH windows AS (
  SELECT ts, sum(qty) OVER last_hour AS units_handled, count(*) OVER last_hour AS n_movements
  FROM ({movements})
  WINDOW last_hour AS (ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
)
SELECT ts::DATE AS day, ts AS window_end, units_handled::BIGINT AS units_handled, n_movements
FROM windows
QUALIFY row_number() OVER (PARTITION BY ts::DATE ORDER BY units_handled DESC, ts) = 1
