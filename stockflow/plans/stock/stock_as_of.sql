SELECT p.probe_id, p.goods_id, p.ts,
       if(p.goods_id IS NULL OR p.ts IS NULL, NULL, coalesce(h.units, 0)) AS units
FROM stock_probes p
ASOF LEFT JOIN ({stock_history}) h ON p.goods_id = h.goods_id AND p.ts >= h.valid_from
