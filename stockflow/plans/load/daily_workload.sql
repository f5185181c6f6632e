SELECT ts::DATE AS day, count(*) AS n_movements,
       sum(if(kind = 'receipt', qty, 0))::BIGINT AS units_in,
       sum(if(kind = 'sale', qty, 0))::BIGINT AS units_out
FROM ({movements})
GROUP BY 1
