WITH RECURSIVE sized AS (
  SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
  FROM documents
),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
  FROM sized
  GROUP BY source
),
-- Words per weight, raised each time that more sources reach their cap.
levels(level) AS (
  SELECT 0::DOUBLE
  UNION
  SELECT (SELECT sum(if(weight * level > 3 * source_size, -2, 1) * source_size)
                 / sum(weight) FILTER (weight * level <= 3 * source_size) FROM sources)
  FROM levels
),
targets AS (
  SELECT *, least(3 * source_size, weight * level) AS target,
         if(source_size = 0, 0, target / source_size) AS rate
  FROM sources, (SELECT max(level) AS level FROM levels)
)
SELECT doc_id, size, source_size, target,
       size * (floor(rate)::BIGINT
               + ((('0x' || sha256('mix0:' || doc_id)[:8])::BIGINT + 0.5) / 4294967296
                  < rate - floor(rate))::BIGINT) AS taken
FROM sized
JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
