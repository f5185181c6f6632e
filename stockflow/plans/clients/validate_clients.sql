SELECT request_id, ts, name, nullif(lower(trim(name, ' ')), '') AS client_key,
       if(client_key IS NULL, 'missing_name', NULL) AS reject_reason
FROM (SELECT DISTINCT * FROM client_requests)
