SELECT date_trunc('month', l.ts)::DATE AS month, category, sum(p.units)::BIGINT AS units,
       sum(if(p.cost IS NULL, p.units, 0))::BIGINT AS uncosted_units,
       sum(p.units * l.unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS revenue,
       coalesce(sum(p.cost), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(p.units * l.unit_price::DECIMAL(28, 2) - p.cost), 0)::DECIMAL(28, 2) AS margin
FROM ({fifo_cost_of_sales}) p
JOIN order_lines l USING (order_id, line_no)
JOIN goods g ON g.goods_id = p.goods_id
GROUP BY 1, 2
