WITH keyed AS (
  SELECT request_id, ts, trim(r.name, ' ') AS name, lower(trim(r.name, ' ')) AS client_key,
         regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone_key
  FROM client_requests r
)
SELECT keyed.*
FROM keyed
ANTI JOIN persons p
  ON lower(trim(p.name, ' ')) = client_key
     AND regexp_replace(coalesce(p.phone, ''), '[^0-9]', '', 'g') = phone_key
WHERE client_key <> ''
QUALIFY row_number() OVER (PARTITION BY client_key, phone_key ORDER BY ts NULLS LAST, request_id) = 1
