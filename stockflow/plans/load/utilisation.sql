SELECT *, volume / nullif(capacity, 0) AS utilisation, volume > capacity AS over_capacity
FROM (
  SELECT day, volume,
         (SELECT coalesce(sum(capacity), 0) FROM storage_bays
          WHERE opened_on <= day AND (closed_on IS NULL OR closed_on > day))::BIGINT AS capacity
  FROM ({daily_load})
)
