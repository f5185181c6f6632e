SELECT goods_id, count(*) AS n_lines, regr_slope(ln(qty), ln(unit_price)) AS elasticity,
       regr_intercept(ln(qty), ln(unit_price)) AS intercept
FROM order_lines
WHERE qty > 0 AND unit_price > 0
GROUP BY goods_id
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT qty) > 1
