WITH aged AS (
  SELECT *, max(ts::DATE) OVER () - ts::DATE AS age,
         least(qty, up_to - sum(if(kind = 'sale', qty, 0)) OVER (PARTITION BY goods_id))::BIGINT
           AS remaining
  FROM ({unit_stretches})
)
SELECT goods_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE '366+' END AS age_band,
       sum(remaining)::BIGINT AS units, sum(remaining * unit_volume)::BIGINT AS volume,
       min(ts) AS oldest_at,
       sum(remaining * coalesce(unit_cost, 0)::DECIMAL(28, 2))::DECIMAL(28, 2) AS cost
FROM aged
WHERE kind = 'receipt' AND remaining > 0
GROUP BY 1, 2
