WITH activity AS (
  SELECT client_id, max(t) AS last_active_at, coalesce(max(t) < '2024-01-01', false) AS erased
  FROM (
    SELECT client_id, registered_at AS t FROM persons
    UNION ALL SELECT client_id, ts FROM order_lines
    UNION ALL SELECT client_id, arrived_at FROM order_requests
    UNION ALL SELECT client_id, arrived_at FROM order_messages
  )
  GROUP BY client_id
)
SELECT client_id, if(erased, '', name) AS name, if(erased, NULL, email) AS email,
       if(erased, NULL, phone) AS phone, registered_at, last_active_at, erased
FROM persons JOIN activity USING (client_id)
