SELECT date_trunc('month', ts)::DATE AS month, count(*) AS n_rows, sum(qty)::BIGINT AS units,
       sum(qty * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS amount,
       CASE WHEN bool_or(arrived_at >= TIMESTAMP '2024-10-01') THEN 'replace'
            WHEN bool_or(arrived_at >= TIMESTAMP '2024-07-01') THEN 'append'
            ELSE 'create' END AS last_write
FROM order_lines
GROUP BY 1
