WITH stretches AS ({unit_stretches}),
lines AS (
  SELECT s.ref_id, s.ts, if(r.ts IS NULL, NULL, greatest(r.ts, s.ts)) AS covered_at
  FROM (SELECT * FROM stretches WHERE kind = 'sale') s
  ASOF LEFT JOIN (SELECT * FROM stretches WHERE kind = 'receipt') r
    ON s.goods_id = r.goods_id AND s.up_to <= r.up_to
)
SELECT ref_id AS order_id, count(*) AS n_lines,
       count(*) FILTER (covered_at IS NULL OR covered_at > ts) AS n_late_lines,
       min(ts) AS ordered_at, if(count(covered_at) = count(*), max(covered_at), NULL) AS ready_at
FROM lines
GROUP BY ref_id
