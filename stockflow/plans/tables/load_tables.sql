WITH movements AS ({movements}),
counts AS (
  SELECT 'persons' AS table_name, count(*) AS rows_read, count(DISTINCT t) AS kept,
         kept AS loaded, NULL AS units
  FROM persons t
  UNION ALL
  SELECT 'goods', count(*), count(DISTINCT t), count(DISTINCT t), NULL FROM goods t
  UNION ALL
  SELECT 'receipts', count(*), count(DISTINCT t),
         (SELECT count(*) FROM movements WHERE kind = 'receipt'),
         (SELECT coalesce(sum(m.qty), 0) FROM movements m WHERE kind = 'receipt')
  FROM receipts t
  UNION ALL
  SELECT 'order_lines', count(*), count(DISTINCT t),
         (SELECT count(*) FROM movements WHERE kind = 'sale'),
         (SELECT coalesce(sum(m.qty), 0) FROM movements m WHERE kind = 'sale')
  FROM order_lines t
)
SELECT table_name, rows_read, rows_read - kept AS copies, kept - loaded AS rejected, loaded,
       units::BIGINT AS units
FROM counts
