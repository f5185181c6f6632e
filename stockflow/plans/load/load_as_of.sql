SELECT p.probe_id, p.ts, if(p.ts IS NULL, NULL, coalesce(s.units, 0)) AS units,
       if(p.ts IS NULL, NULL, coalesce(s.volume, 0)) AS volume
FROM stock_probes p
ASOF LEFT JOIN ({store_state}) s ON p.ts >= s.ts
