SELECT receipt_id, r.goods_id, count(*) AS n_lines, sum(l.qty)::BIGINT AS units_ordered,
       min(l.ts) AS first_sold_at, least(sum(l.qty), r.qty)::BIGINT AS direct_units
FROM (SELECT DISTINCT * FROM receipts) r
JOIN order_lines l ON l.goods_id = r.goods_id AND l.ts BETWEEN r.ts AND r.ts + INTERVAL 4 HOUR
WHERE r.qty > 0 AND l.qty > 0
GROUP BY receipt_id, r.goods_id, r.qty
