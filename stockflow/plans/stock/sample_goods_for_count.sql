WITH valued AS (
  SELECT goods_id, sum(units_delta * list_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS stock_value
  FROM ({movements})
  GROUP BY goods_id
  HAVING stock_value > 0
),
laid_out AS (SELECT *, sum(stock_value) OVER (ORDER BY goods_id) AS up_to FROM valued),
points AS (SELECT sum(stock_value) * unnest(range(1, 400, 2)) AS point FROM valued)
SELECT goods_id, stock_value, count(*)::INTEGER AS n_points
FROM laid_out
JOIN points ON point > (up_to - stock_value) * 400 AND point <= up_to * 400
GROUP BY ALL
