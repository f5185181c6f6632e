WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY goods_id) AS n_baskets
  FROM (SELECT DISTINCT order_id, goods_id FROM order_lines)
)
SELECT a.goods_id,
       (row_number() OVER (PARTITION BY a.goods_id ORDER BY count(*) DESC, b.goods_id))::INTEGER
         AS partner_rank,
       b.goods_id AS partner_id, count(*) AS n_together, count(*) / a.n_baskets AS confidence,
       confidence / (b.n_baskets / (SELECT count(DISTINCT order_id) FROM order_lines)) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.goods_id <> b.goods_id
GROUP BY a.goods_id, b.goods_id, a.n_baskets, b.n_baskets
HAVING count(*) >= 3
QUALIFY partner_rank <= 5
