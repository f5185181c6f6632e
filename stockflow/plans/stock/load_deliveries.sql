WITH split AS (
  SELECT *, list_transform(string_split(raw_line, ';'), lambda field: trim(field, ' ')) AS f
  FROM delivery_lines
),
parsed AS (
  SELECT line_id,
         coalesce(trim(raw_line, ' '), '') = '' OR f[1] = 'receipt_id' AS skipped,
         CASE WHEN f[2] SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S')
              WHEN f[2] SIMILAR TO '\d\d\.\d\d\.\d\d\d\d \d\d:\d\d' THEN try_strptime(f[2], '%d.%m.%Y %H:%M')
         END AS stamp,
         coalesce(
           len(f) = 5 AND year(stamp) > 0 AND f[5] SIMILAR TO '(\d{1,16}[.,]\d\d)?'
           AND f[1] SIMILAR TO '-?\d{1,18}' AND f[3] SIMILAR TO '-?\d{1,18}'
           AND f[4] SIMILAR TO '-?\d{1,18}', false
         ) AS sound,
         if(sound, f[1], NULL)::BIGINT AS receipt_id, if(sound, stamp, NULL) AS ts,
         if(sound, f[3], NULL)::BIGINT AS goods_id, if(sound, f[4], NULL)::BIGINT AS qty,
         if(sound, nullif(replace(f[5], ',', '.'), ''), NULL)::DECIMAL(18, 2) AS unit_cost
  FROM split
),
checked AS (
  SELECT *, CASE WHEN skipped THEN 'skipped' WHEN NOT sound THEN 'malformed'
                 WHEN goods_id NOT IN (SELECT goods_id FROM goods) THEN 'unknown_goods'
                 WHEN qty < 1 THEN 'bad_qty'
                 WHEN receipt_id IN (SELECT receipt_id FROM receipts) THEN 'repeat' END AS fault
  FROM parsed
)
SELECT line_id,
       coalesce(
         fault, if(line_id = min(line_id) OVER (PARTITION BY receipt_id, fault), 'loaded', 'repeat')
       ) AS status,
       receipt_id, ts, goods_id, qty, unit_cost
FROM checked
