WITH newcomers AS (
  SELECT *
  FROM ({validate_clients})
  WHERE client_key IS NOT NULL AND client_key NOT IN (SELECT lower(trim(name, ' ')) FROM persons)
  QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY ts NULLS LAST, request_id) = 1
)
SELECT (SELECT coalesce(max(client_id), 0) FROM persons)
         + row_number() OVER (ORDER BY ts NULLS LAST, request_id) AS client_id,
       request_id, ts, trim(name, ' ') AS name
FROM newcomers
