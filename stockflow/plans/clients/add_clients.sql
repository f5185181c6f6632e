SELECT client_id, name, registered_at, NULL::BIGINT AS request_id FROM persons
UNION ALL
SELECT client_id, name, ts, request_id FROM ({assign_ids})
