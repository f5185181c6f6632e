WITH busy AS (
  SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS n FROM delivery_lines GROUP BY 1
),
hours AS (
  SELECT unnest(range(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM busy
),
counted AS (
  SELECT hour_start, coalesce(n, 0) AS n_lines,
         coalesce(sum(n) OVER day_before, 0)::BIGINT AS day_before_lines,
         coalesce(lag(n, 168) OVER (ORDER BY hour_start), 0) AS week_ago_lines
  FROM hours
  LEFT JOIN busy USING (hour_start)
  WINDOW day_before AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT *, 96 * n_lines < day_before_lines AND 4 * n_lines < week_ago_lines AS lull
FROM counted
